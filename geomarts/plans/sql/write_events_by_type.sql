SELECT event_type, count(*) AS rows FROM geo_events GROUP BY event_type
