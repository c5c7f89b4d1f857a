WITH zones AS (
    SELECT CAST(id AS INTEGER) AS zone_id,
           trim(city, ' ' || chr(9) || chr(10) || chr(13)) AS city,
           CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS zlat,
           CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS zlon,
           tz
    FROM geo_cities
),
msg AS (
    SELECT row_number() OVER () AS rid, event.message_from AS user_id, event.message_id AS message_id,
           event.datetime AS datetime_text, date, lat, lon
    FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
lm AS (
    SELECT r.*, z.zone_id, z.city, z.tz, z.zlat, z.zlon
    FROM msg AS r JOIN zones AS z ON TRUE
    QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(z.zlat - r.lat) / 2) * sin(radians(z.zlat - r.lat) / 2) + cos(radians(r.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - r.lon) / 2) * sin(radians(z.zlon - r.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(z.zlat - r.lat) / 2) * sin(radians(z.zlat - r.lat) / 2) + cos(radians(r.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - r.lon) / 2) * sin(radians(z.zlon - r.lon) / 2) END)), z.zone_id) = 1
),
steps AS (
    SELECT user_id, date, message_id, zone_id, lat, lon, city,
           lag(city) OVER (PARTITION BY user_id ORDER BY date, message_id NULLS FIRST, zone_id, lat, lon) AS prev_city
    FROM lm
),
ch AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY date, message_id NULLS FIRST, zone_id, lat, lon) AS INTEGER) AS seq,
           date, message_id, prev_city AS from_city, city AS to_city
    FROM steps WHERE prev_city IS NOT NULL AND city <> prev_city
)
SELECT user_id, seq, date, message_id, from_city, to_city FROM ch
