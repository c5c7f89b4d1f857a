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
timed AS (
    SELECT DISTINCT user_id, CASE WHEN regexp_full_match(datetime_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN TRY_CAST(replace(datetime_text, 'T', ' ') AS TIMESTAMP) END AS t, message_id, zone_id FROM lm
),
steps AS (
    SELECT user_id, zone_id, t AS a, lead(t) OVER (PARTITION BY user_id ORDER BY t, message_id NULLS FIRST, zone_id) AS b FROM timed WHERE t IS NOT NULL
),
weeks AS (
    SELECT user_id, zone_id, a, b, unnest(range(CAST(date_trunc('week', a) AS TIMESTAMP), b, INTERVAL 7 DAY)) AS monday FROM steps WHERE b > a
)
SELECT user_id, zone_id, CAST(monday AS DATE) AS week,
       CAST(sum(epoch_us(least(b, monday + INTERVAL 7 DAY)) - epoch_us(greatest(a, monday))) AS BIGINT) / 3600000000 AS hours
FROM weeks GROUP BY user_id, zone_id, monday
