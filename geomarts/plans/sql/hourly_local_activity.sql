WITH zones AS (
    SELECT CAST(id AS INTEGER) AS zone_id,
           trim(city, ' ' || chr(9) || chr(10) || chr(13)) AS city,
           CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS zlat,
           CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS zlon,
           tz
    FROM geo_cities
),
ev AS (
    SELECT row_number() OVER () AS rid, CASE WHEN regexp_full_match(event.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN TRY_CAST(replace(event.datetime, 'T', ' ') AS TIMESTAMP) END AS t, lat, lon FROM geo_events
    WHERE event_type = 'message' AND lat IS NOT NULL AND lon IS NOT NULL
),
tt AS (
    SELECT r.*, z.zone_id, z.city, z.tz, z.zlat, z.zlon
    FROM ev AS r JOIN zones AS z ON TRUE
    QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(z.zlat - r.lat) / 2) * sin(radians(z.zlat - r.lat) / 2) + cos(radians(r.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - r.lon) / 2) * sin(radians(z.zlon - r.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(z.zlat - r.lat) / 2) * sin(radians(z.zlat - r.lat) / 2) + cos(radians(r.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - r.lon) / 2) * sin(radians(z.zlon - r.lon) / 2) END)), z.zone_id) = 1
)
SELECT zone_id, CAST(hour(timezone(tz, timezone('UTC', t))) AS INTEGER) AS local_hour, count(*) AS messages
FROM tt WHERE t IS NOT NULL AND tz IS NOT NULL GROUP BY ALL
