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
last AS (
    SELECT user_id, message_id, date,
           CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat END AS lat,
           CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon END AS lon
    FROM m
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date DESC, message_id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
),
t AS (
    SELECT last.user_id, z.zone_id, z.city FROM last JOIN zones AS z ON TRUE WHERE last.lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY last.user_id ORDER BY 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(z.zlat - last.lat) / 2) * sin(radians(z.zlat - last.lat) / 2) + cos(radians(last.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - last.lon) / 2) * sin(radians(z.zlon - last.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(z.zlat - last.lat) / 2) * sin(radians(z.zlat - last.lat) / 2) + cos(radians(last.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - last.lon) / 2) * sin(radians(z.zlon - last.lon) / 2) END)), z.zone_id) = 1
)
SELECT last.user_id, last.message_id, last.date, last.lat, last.lon, t.zone_id, t.city FROM last LEFT JOIN t USING (user_id)
