WITH q AS (
    SELECT event_type, date, event.message_id AS message_id, event.datetime AS datetime_text, lat, lon,
           event.message_from AS sender, event.user AS subscriber, event.subscription_channel AS channel
    FROM geo_events
)
SELECT event_type, date, message_id, datetime_text, lat, lon, 'bad_datetime' AS reason FROM q
WHERE datetime_text IS NOT NULL AND (CASE WHEN regexp_full_match(datetime_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN TRY_CAST(replace(datetime_text, 'T', ' ') AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT event_type, date, message_id, datetime_text, lat, lon, 'half_located' FROM q WHERE (lat IS NULL) <> (lon IS NULL)
UNION ALL
SELECT event_type, date, message_id, datetime_text, lat, lon, 'out_of_range' FROM q
WHERE lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180
UNION ALL
SELECT event_type, date, message_id, datetime_text, lat, lon, 'no_sender' FROM q WHERE event_type = 'message' AND sender IS NULL
UNION ALL
SELECT event_type, date, message_id, datetime_text, lat, lon, 'no_subscription_key' FROM q
WHERE event_type = 'subscription' AND (subscriber IS NULL OR channel IS NULL)
