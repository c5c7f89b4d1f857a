WITH records AS (
    SELECT unnest(string_split_regex(content, '\r\n|\r|\n')[2:]) AS r FROM geo_cities_csv
),
fields AS (
    SELECT regexp_extract_all(r || ';', '("[^"]*"|[^;"]*);', 1) AS f FROM records WHERE trim(r) <> ''
),
typed AS (
    SELECT TRY_CAST(trim(f[1], '"') AS INTEGER) AS zone_id, trim(trim(f[2], '"')) AS city,
           TRY_CAST(replace(trim(f[3], '"'), ',', '.') AS DOUBLE) AS lat, TRY_CAST(replace(trim(f[4], '"'), ',', '.') AS DOUBLE) AS lon
    FROM fields
),
zones AS (
    SELECT 'new' AS survey, zone_id, lat AS zlat, lon AS zlon FROM typed
    WHERE zone_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
    UNION ALL
    SELECT 'old', CAST(id AS INTEGER), CAST(replace(trim(lat), ',', '.') AS DOUBLE), CAST(replace(trim(lng), ',', '.') AS DOUBLE) FROM geo_cities
),
points AS (SELECT DISTINCT lat, lon FROM geo_events WHERE lat IS NOT NULL AND lon IS NOT NULL),
far AS (
    SELECT p.lat, p.lon, survey, zone_id,
           pow(sin(radians(zlat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(zlat)) * pow(sin(radians(zlon - p.lon) / 2), 2) AS h
    FROM points AS p CROSS JOIN zones
),
tagged AS (SELECT lat, lon, survey, arg_min(zone_id, (h, zone_id)) AS zone_id FROM far GROUP BY ALL)
SELECT o.zone_id AS old_zone_id, n.zone_id AS new_zone_id, count(*) AS events, count(DISTINCT event.message_from) AS senders
FROM geo_events AS e
JOIN tagged AS o ON o.survey = 'old' AND o.lat = e.lat AND o.lon = e.lon
JOIN tagged AS n ON n.survey = 'new' AND n.lat = e.lat AND n.lon = e.lon
GROUP BY ALL
