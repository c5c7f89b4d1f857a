WITH m AS (
    SELECT event.message_from AS user_id, event.message_id AS message_id, date, lat, lon FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL
),
pos AS (
    SELECT user_id, lat, lon FROM m
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date DESC, message_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
),
located_pos AS (SELECT * FROM pos WHERE lat IS NOT NULL AND lon IS NOT NULL),
near AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right, 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(b.lat - a.lat) / 2) * sin(radians(b.lat - a.lat) / 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) * sin(radians(b.lon - a.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(b.lat - a.lat) / 2) * sin(radians(b.lat - a.lat) / 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) * sin(radians(b.lon - a.lon) / 2) END)) AS distance_km
    FROM located_pos AS a JOIN located_pos AS b ON a.user_id <> b.user_id
    WHERE 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(b.lat - a.lat) / 2) * sin(radians(b.lat - a.lat) / 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) * sin(radians(b.lon - a.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(b.lat - a.lat) / 2) * sin(radians(b.lat - a.lat) / 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) * sin(radians(b.lon - a.lon) / 2) END)) <= 1.0
)
SELECT p.user_id, count(n.user_right) AS neighbours
FROM located_pos AS p LEFT JOIN near AS n ON n.user_left = p.user_id GROUP BY p.user_id
