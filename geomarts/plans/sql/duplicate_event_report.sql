WITH c AS (SELECT event, date, lat, lon, event_type, count(*) AS n FROM geo_events GROUP BY ALL)
SELECT event_type, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_copies, max(n) AS max_copies
FROM c GROUP BY event_type
