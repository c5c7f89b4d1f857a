WITH zones AS (
    SELECT CAST(id AS INTEGER) AS zone_id,
           trim(city, ' ' || chr(9) || chr(10) || chr(13)) AS city,
           CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS zlat,
           CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS zlon,
           tz
    FROM geo_cities
),
ev AS (
    SELECT row_number() OVER () AS rid, event_type, date, event.message_id AS message_id,
           event.message_from AS message_from, lat, lon
    FROM geo_events
),
t AS (
    SELECT ev.rid, z.zone_id, z.city, z.zlat, z.zlon FROM ev JOIN zones AS z ON TRUE
    WHERE ev.lat IS NOT NULL AND ev.lon IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ev.rid ORDER BY 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(z.zlat - ev.lat) / 2) * sin(radians(z.zlat - ev.lat) / 2) + cos(radians(ev.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - ev.lon) / 2) * sin(radians(z.zlon - ev.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(z.zlat - ev.lat) / 2) * sin(radians(z.zlat - ev.lat) / 2) + cos(radians(ev.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - ev.lon) / 2) * sin(radians(z.zlon - ev.lon) / 2) END)), z.zone_id) = 1
)
SELECT ev.event_type, ev.date, ev.message_id, ev.message_from, ev.lat, ev.lon, t.zone_id, t.city,
       2 * 6371 * asin(sqrt(CASE WHEN sin(radians(t.zlat - ev.lat) / 2) * sin(radians(t.zlat - ev.lat) / 2) + cos(radians(ev.lat)) * cos(radians(t.zlat)) * sin(radians(t.zlon - ev.lon) / 2) * sin(radians(t.zlon - ev.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(t.zlat - ev.lat) / 2) * sin(radians(t.zlat - ev.lat) / 2) + cos(radians(ev.lat)) * cos(radians(t.zlat)) * sin(radians(t.zlon - ev.lon) / 2) * sin(radians(t.zlon - ev.lon) / 2) END)) AS distance_km
FROM ev LEFT JOIN t USING (rid)
