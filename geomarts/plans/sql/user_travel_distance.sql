WITH m AS (
    SELECT event.message_from AS user_id, event.message_id AS message_id, date, lat, lon FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
s AS (
    SELECT user_id, 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(lat - lag(lat) OVER w) / 2) * sin(radians(lat - lag(lat) OVER w) / 2) + cos(radians(lag(lat) OVER w)) * cos(radians(lat)) * sin(radians(lon - lag(lon) OVER w) / 2) * sin(radians(lon - lag(lon) OVER w) / 2) > 1 THEN 1.0 ELSE sin(radians(lat - lag(lat) OVER w) / 2) * sin(radians(lat - lag(lat) OVER w) / 2) + cos(radians(lag(lat) OVER w)) * cos(radians(lat)) * sin(radians(lon - lag(lon) OVER w) / 2) * sin(radians(lon - lag(lon) OVER w) / 2) END)) AS leg
    FROM m
    WINDOW w AS (PARTITION BY user_id ORDER BY date, message_id NULLS FIRST, lat, lon)
)
SELECT user_id, coalesce(sum(leg), 0.0) AS total_km, max(leg) AS max_leg_km FROM s GROUP BY user_id
