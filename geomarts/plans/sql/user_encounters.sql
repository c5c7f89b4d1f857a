WITH p AS (
    SELECT DISTINCT user_id, lat, lon, t FROM (
        SELECT event.message_from AS user_id, lat, lon, CASE WHEN regexp_full_match(event.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN TRY_CAST(replace(event.datetime, 'T', ' ') AS TIMESTAMP) END AS t FROM geo_events
        WHERE event_type = 'message' AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    ) AS x WHERE t IS NOT NULL
),
met AS (
    SELECT a.user_id AS user_left, b.user_id AS user_right, greatest(a.t, b.t) AS t
    FROM p AS a JOIN p AS b ON b.t BETWEEN a.t - INTERVAL 1 HOUR AND a.t + INTERVAL 1 HOUR
    WHERE a.user_id < b.user_id AND 2 * 6371 * asin(sqrt(least(1.0, sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) <= 1
)
SELECT user_left, user_right, count(DISTINCT CAST(t AS DATE)) AS days, min(t) AS first_met, max(t) AS last_met FROM met GROUP BY user_left, user_right
