SELECT event.message_id AS message_id, event.message_from AS user_id, event.message_to AS message_to, date,
       CASE WHEN regexp_full_match(event.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN TRY_CAST(replace(event.datetime, 'T', ' ') AS TIMESTAMP) END AS datetime, lat, lon
FROM geo_events WHERE event_type = 'message' AND event.message_from IS NOT NULL
