WITH d AS (
    SELECT DISTINCT * FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
s AS (
    SELECT event.message_from AS user_id, event.message_id AS message_id, date, lat, lon,
           lag(event.message_id) OVER w AS prev_message_id, lag(date) OVER w AS prev_date,
           lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon, row_number() OVER w AS rn
    FROM d
    WINDOW w AS (PARTITION BY event.message_from ORDER BY date, event.message_id NULLS FIRST, lat, lon, event)
)
SELECT user_id, message_id, date, prev_message_id, prev_date, 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(lat - prev_lat) / 2) * sin(radians(lat - prev_lat) / 2) + cos(radians(prev_lat)) * cos(radians(lat)) * sin(radians(lon - prev_lon) / 2) * sin(radians(lon - prev_lon) / 2) > 1 THEN 1.0 ELSE sin(radians(lat - prev_lat) / 2) * sin(radians(lat - prev_lat) / 2) + cos(radians(prev_lat)) * cos(radians(lat)) * sin(radians(lon - prev_lon) / 2) * sin(radians(lon - prev_lon) / 2) END)) AS distance_km
FROM s WHERE rn > 1
