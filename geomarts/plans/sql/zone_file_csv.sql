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
)
SELECT zone_id, city, lat, lon FROM typed WHERE zone_id IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
