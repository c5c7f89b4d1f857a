WITH zones AS (
    SELECT CAST(id AS INTEGER) AS zone_id,
           trim(city, ' ' || chr(9) || chr(10) || chr(13)) AS city,
           CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS zlat,
           CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS zlon,
           tz
    FROM geo_cities
),
m AS (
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
),
edges AS (
    SELECT DISTINCT event.user AS subscriber, event.subscription_channel AS channel FROM geo_events
    WHERE event.user IS NOT NULL AND event.subscription_channel IS NOT NULL
),
contacts AS (
    SELECT event.message_from AS a, event.message_to AS b FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
    UNION
    SELECT event.message_to AS a, event.message_from AS b FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
),
shared AS (
    SELECT n.user_left, n.user_right, n.distance_km, count(*) AS shared_channels
    FROM near AS n
    JOIN edges AS el ON el.subscriber = n.user_left
    JOIN edges AS er ON er.subscriber = n.user_right AND er.channel = el.channel
    GROUP BY ALL
),
friends AS (
    SELECT s.* FROM shared AS s
    WHERE NOT EXISTS (SELECT 1 FROM contacts AS c WHERE c.a = s.user_left AND c.b = s.user_right)
),
left_city AS (
    SELECT p.user_id, z.city FROM located_pos AS p JOIN zones AS z ON TRUE
    QUALIFY row_number() OVER (PARTITION BY p.user_id ORDER BY 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(z.zlat - p.lat) / 2) * sin(radians(z.zlat - p.lat) / 2) + cos(radians(p.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - p.lon) / 2) * sin(radians(z.zlon - p.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(z.zlat - p.lat) / 2) * sin(radians(z.zlat - p.lat) / 2) + cos(radians(p.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - p.lon) / 2) * sin(radians(z.zlon - p.lon) / 2) END)), z.zone_id) = 1
)
SELECT lc.city AS zone_id, count(*) AS pairs, count(DISTINCT f.user_left) AS users
FROM friends AS f JOIN left_city AS lc ON lc.user_id = f.user_left GROUP BY lc.city
