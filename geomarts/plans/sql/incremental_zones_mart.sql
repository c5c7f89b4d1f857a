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
),
zones AS (
    SELECT CAST(id AS INTEGER) AS zone_id,
           trim(city, ' ' || chr(9) || chr(10) || chr(13)) AS city,
           CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS zlat,
           CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS zlon,
           tz
    FROM geo_cities
),
ev AS (
    SELECT row_number() OVER () AS rid, event_type, date, event.message_id AS message_id,
           event.message_from AS message_from, lat, lon
    FROM (SELECT event, date, lat, lon, event_type FROM geo_events UNION ALL SELECT event, date, lat, lon, event_type FROM late_new)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
),
t AS (
    SELECT r.*, z.zone_id, z.city, z.tz, z.zlat, z.zlon
    FROM ev AS r JOIN zones AS z ON TRUE
    QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(z.zlat - r.lat) / 2) * sin(radians(z.zlat - r.lat) / 2) + cos(radians(r.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - r.lon) / 2) * sin(radians(z.zlon - r.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(z.zlat - r.lat) / 2) * sin(radians(z.zlat - r.lat) / 2) + cos(radians(r.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - r.lon) / 2) * sin(radians(z.zlon - r.lon) / 2) END)), z.zone_id) = 1
),
g AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(date_trunc('week', date) AS DATE) AS week, zone_id,
           count(*) FILTER (WHERE event_type = 'message') AS m,
           count(*) FILTER (WHERE event_type = 'reaction') AS r,
           count(*) FILTER (WHERE event_type = 'subscription') AS s
    FROM t GROUP BY ALL
),
c AS (
    SELECT month, week, zone_id,
           CAST(sum(m) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_message,
           CAST(sum(r) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_reaction,
           CAST(sum(s) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_subscription,
           CAST(sum(m) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_message,
           CAST(sum(r) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_reaction,
           CAST(sum(s) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_subscription
    FROM g
),
anchors AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(date_trunc('week', date) AS DATE) AS week, zone_id
    FROM t WHERE message_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_from ORDER BY date DESC, message_id DESC NULLS LAST, zone_id DESC) = 1
),
au AS (SELECT month, week, zone_id, count(*) AS n FROM anchors GROUP BY ALL),
uc AS (
    SELECT month, week, zone_id,
           CAST(sum(n) OVER (PARTITION BY week, zone_id) AS BIGINT) AS week_user,
           CAST(sum(n) OVER (PARTITION BY month, zone_id) AS BIGINT) AS month_user
    FROM au
)
SELECT c.month, c.week, c.zone_id, c.week_message, c.week_reaction, c.week_subscription, uc.week_user,
       c.month_message, c.month_reaction, c.month_subscription, uc.month_user
FROM c LEFT JOIN uc ON uc.month = c.month AND uc.week = c.week AND uc.zone_id = c.zone_id
