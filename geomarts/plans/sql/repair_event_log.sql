SELECT DISTINCT event,
       coalesce(CAST(CASE WHEN regexp_full_match(event.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN TRY_CAST(replace(event.datetime, 'T', ' ') AS TIMESTAMP) END AS DATE), date) AS date,
       lat, lon, event_type
FROM geo_events
