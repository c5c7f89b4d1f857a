SELECT event_type, count(*) AS rows,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS unlocated,
       count(*) FILTER (WHERE (lat IS NULL) <> (lon IS NULL)) AS half_located,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) / count(*) AS unlocated_share
FROM geo_events GROUP BY event_type
