WITH late_new AS (
    SELECT l.event, l.date, l.lat, l.lon, l.event_type, min(l.loaded_at) AS loaded_at
    FROM geo_events_late AS l
    WHERE NOT EXISTS (
      SELECT 1 FROM geo_events AS g
      WHERE g.event.message_id IS NOT DISTINCT FROM l.event.message_id
      AND g.event.message_from IS NOT DISTINCT FROM l.event.message_from
      AND g.event.message_to IS NOT DISTINCT FROM l.event.message_to
      AND g.event.message IS NOT DISTINCT FROM l.event.message
      AND g.event.datetime IS NOT DISTINCT FROM l.event.datetime
      AND g.event.reaction_from IS NOT DISTINCT FROM l.event.reaction_from
      AND g.event.reaction_type IS NOT DISTINCT FROM l.event.reaction_type
      AND g.event.user IS NOT DISTINCT FROM l.event.user
      AND g.event.subscription_channel IS NOT DISTINCT FROM l.event.subscription_channel
      AND g.date IS NOT DISTINCT FROM l.date
      AND g.lat IS NOT DISTINCT FROM l.lat
      AND g.lon IS NOT DISTINCT FROM l.lon
      AND g.event_type IS NOT DISTINCT FROM l.event_type
    )
    GROUP BY ALL
)
SELECT event, date, lat, lon, event_type, CAST(NULL AS TIMESTAMP) AS loaded_at FROM geo_events
UNION ALL
SELECT event, date, lat, lon, event_type, loaded_at FROM late_new
