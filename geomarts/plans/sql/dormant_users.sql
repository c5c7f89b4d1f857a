WITH mx AS (SELECT max(date) AS d FROM geo_events),
l AS (
    SELECT event.message_from AS user_id, max(date) AS last_date FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL GROUP BY 1
)
SELECT l.user_id, l.last_date, CAST(date_diff('day', l.last_date, mx.d) AS INTEGER) AS days_silent
FROM l CROSS JOIN mx WHERE date_diff('day', l.last_date, mx.d) > 30
