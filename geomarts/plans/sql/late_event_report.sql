WITH t AS (SELECT event_type, date, CASE WHEN regexp_full_match(event.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN TRY_CAST(replace(event.datetime, 'T', ' ') AS TIMESTAMP) END AS t FROM geo_events)
SELECT event_type, CAST(date_diff('day', CAST(t AS DATE), date) AS INTEGER) AS lag_days, count(*) AS events
FROM t WHERE t IS NOT NULL AND date_diff('day', CAST(t AS DATE), date) <> 0 GROUP BY ALL
