WITH zones AS (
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
    FROM geo_events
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
wu AS (SELECT week, zone_id, count(*) AS week_user FROM anchors GROUP BY ALL),
mu AS (SELECT month, zone_id, count(*) AS month_user FROM anchors GROUP BY ALL)
SELECT c.month, c.week, c.zone_id, c.week_message, c.week_reaction, c.week_subscription,
       CAST(coalesce(wu.week_user, 0) AS BIGINT) AS week_user,
       c.month_message, c.month_reaction, c.month_subscription,
       CAST(coalesce(mu.month_user, 0) AS BIGINT) AS month_user
FROM c LEFT JOIN wu ON wu.week = c.week AND wu.zone_id = c.zone_id
       LEFT JOIN mu ON mu.month = c.month AND mu.zone_id = c.zone_id
