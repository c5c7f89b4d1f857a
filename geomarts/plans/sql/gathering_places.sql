WITH RECURSIVE m AS (
    SELECT event.message_from AS user_id, lat, lon FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
p AS MATERIALIZED (SELECT DISTINCT user_id, lat, lon FROM m),
busy AS MATERIALIZED (  -- all points of one cell are less than 0.1 km apart
    SELECT a.lat, a.lon, (floor(a.lat * 2000), floor(a.lon * 2000)) AS cell FROM p AS a JOIN p AS b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE 2 * 6371 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 0.1
    GROUP BY a.lat, a.lon HAVING count(DISTINCT b.user_id) >= 5
),
steps AS MATERIALIZED (
    SELECT DISTINCT a.cell AS a, b.cell AS b FROM busy AS a JOIN busy AS b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE 2 * 6371 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 0.1
),
reach AS (
    SELECT a, b FROM steps
    UNION
    SELECT r.a, s.b FROM reach AS r JOIN steps AS s ON s.a = r.b
),
place AS (SELECT a AS cell, min(b) AS place FROM reach GROUP BY a)
SELECT min((m.lat, m.lon))[1] AS lat, min((m.lat, m.lon))[2] AS lon, count(DISTINCT user_id) AS users, count(*) AS messages
FROM place JOIN busy USING (cell) JOIN m USING (lat, lon) GROUP BY place
