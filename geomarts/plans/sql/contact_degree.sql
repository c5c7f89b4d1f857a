WITH r AS (
    SELECT event.message_from AS s, event.message_to AS t FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
      AND event.message_from <> event.message_to
),
b AS (SELECT s AS user_id, t AS other, 1 AS sent, 0 AS recv FROM r UNION ALL SELECT t, s, 0, 1 FROM r)
SELECT user_id, count(DISTINCT other) AS contacts, CAST(sum(sent) AS BIGINT) AS sent, CAST(sum(recv) AS BIGINT) AS received
FROM b GROUP BY user_id
