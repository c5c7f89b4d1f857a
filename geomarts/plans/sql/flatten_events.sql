SELECT event_type, date, event.message_id AS message_id, event.message_from AS message_from,
       event.message_to AS message_to, event.message AS message, CASE WHEN regexp_full_match(event.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN TRY_CAST(replace(event.datetime, 'T', ' ') AS TIMESTAMP) END AS datetime,
       event.datetime AS datetime_text, event.reaction_from AS reaction_from, event.reaction_type AS reaction_type,
       event.user AS subscriber, event.subscription_channel AS subscription_channel, lat, lon
FROM geo_events
