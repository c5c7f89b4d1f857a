WITH m AS (
    SELECT event.message_from AS u, event.message_to AS v, event.message_id AS id, date, lat, lon FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL
),
pos AS (
    SELECT u, lat, lon FROM (
        SELECT *, row_number() OVER (PARTITION BY u ORDER BY date DESC, id DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS k FROM m
    ) AS x WHERE k = 1 AND lat IS NOT NULL AND lon IS NOT NULL
),
subs AS (
    SELECT DISTINCT event.user AS u, event.subscription_channel AS c FROM geo_events
    WHERE event.user IS NOT NULL AND event.subscription_channel IS NOT NULL
),
near AS MATERIALIZED (
    SELECT a.u, b.u AS v, 2 * 6371 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km FROM pos AS a JOIN pos AS b ON b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05 WHERE a.u <> b.u AND 2 * 6371 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 5
),
pairs AS (
    SELECT n.u, n.v, km FROM near AS n
    WHERE EXISTS (SELECT 1 FROM subs AS s JOIN subs AS t ON s.c = t.c WHERE s.u = n.u AND t.u = n.v)
      AND NOT EXISTS (SELECT 1 FROM m WHERE (m.u = n.u AND m.v = n.v) OR (m.u = n.v AND m.v = n.u))
)
SELECT CAST(r AS DOUBLE) AS radius_km, count(u) AS pairs, count(DISTINCT u) AS users
FROM (VALUES (0.5), (1), (2), (5)) AS radii(r) LEFT JOIN pairs ON km <= r GROUP BY r
