SELECT DISTINCT event, date, lat, lon, event_type FROM (SELECT event, date, lat, lon, event_type FROM geo_events UNION ALL SELECT event, date, lat, lon, event_type FROM geo_events_late) AS u
