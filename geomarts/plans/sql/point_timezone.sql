WITH zones AS (
    SELECT CAST(id AS INTEGER) AS zone_id,
           trim(city, ' ' || chr(9) || chr(10) || chr(13)) AS city,
           CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS zlat,
           CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS zlon,
           tz
    FROM geo_cities
),
pts AS (SELECT lat, lon, count(*) AS events FROM geo_events WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY lat, lon)
SELECT p.lat, p.lon, z.zone_id, z.tz, p.events FROM pts AS p JOIN zones AS z ON TRUE
QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(z.zlat - p.lat) / 2) * sin(radians(z.zlat - p.lat) / 2) + cos(radians(p.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - p.lon) / 2) * sin(radians(z.zlon - p.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(z.zlat - p.lat) / 2) * sin(radians(z.zlat - p.lat) / 2) + cos(radians(p.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - p.lon) / 2) * sin(radians(z.zlon - p.lon) / 2) END)), z.zone_id) = 1
