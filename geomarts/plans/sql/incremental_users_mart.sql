WITH zones AS (
    SELECT CAST(id AS INTEGER) AS zone_id,
           trim(city, ' ' || chr(9) || chr(10) || chr(13)) AS city,
           CAST(replace(trim(lat), ',', '.') AS DOUBLE) AS zlat,
           CAST(replace(trim(lng), ',', '.') AS DOUBLE) AS zlon,
           tz
    FROM geo_cities
),
msg AS (
    SELECT row_number() OVER () AS rid, event.message_from AS user_id, event.message_id AS message_id,
           event.datetime AS datetime_text, date, lat, lon
    FROM (SELECT event, date, lat, lon, event_type FROM geo_events UNION ALL SELECT event, date, lat, lon, event_type FROM geo_events_late)
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
),
lm AS (
    SELECT r.*, z.zone_id, z.city, z.tz, z.zlat, z.zlon
    FROM msg AS r JOIN zones AS z ON TRUE
    QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY 2 * 6371 * asin(sqrt(CASE WHEN sin(radians(z.zlat - r.lat) / 2) * sin(radians(z.zlat - r.lat) / 2) + cos(radians(r.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - r.lon) / 2) * sin(radians(z.zlon - r.lon) / 2) > 1 THEN 1.0 ELSE sin(radians(z.zlat - r.lat) / 2) * sin(radians(z.zlat - r.lat) / 2) + cos(radians(r.lat)) * cos(radians(z.zlat)) * sin(radians(z.zlon - r.lon) / 2) * sin(radians(z.zlon - r.lon) / 2) END)), z.zone_id) = 1
),
kept AS (
    SELECT user_id, date, city, message_id, zone_id, lat, lon FROM lm
    QUALIFY row_number() OVER (PARTITION BY user_id, date, city ORDER BY message_id NULLS FIRST, zone_id, lat, lon) = 1
),
marked AS (
    SELECT *, lag(city) OVER (PARTITION BY user_id ORDER BY date, message_id NULLS FIRST, zone_id, lat, lon) AS prev_city,
           max(date) OVER (PARTITION BY user_id) AS last_date
    FROM kept
),
starts AS (SELECT * FROM marked WHERE prev_city IS NULL OR prev_city <> city),
st AS (
    SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS stay_no, city, date AS start_date,
           lead(date) OVER w AS next_start,
           CAST(date_diff('day', date, coalesce(lead(date) OVER w, last_date)) AS INTEGER) AS days
    FROM starts
    WINDOW w AS (PARTITION BY user_id ORDER BY date, message_id NULLS FIRST, zone_id, lat, lon)
),
steps AS (
    SELECT user_id, date, message_id, zone_id, lat, lon, city,
           lag(city) OVER (PARTITION BY user_id ORDER BY date, message_id NULLS FIRST, zone_id, lat, lon) AS prev_city
    FROM lm
),
ch AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY date, message_id NULLS FIRST, zone_id, lat, lon) AS INTEGER) AS seq,
           date, message_id, prev_city AS from_city, city AS to_city
    FROM steps WHERE prev_city IS NOT NULL AND city <> prev_city
),
senders AS (
    SELECT DISTINCT event.message_from AS user_id FROM (SELECT event, date, lat, lon, event_type FROM geo_events UNION ALL SELECT event, date, lat, lon, event_type FROM geo_events_late)
    WHERE event_type = 'message' AND event.message_from IS NOT NULL
),
act AS (SELECT user_id, city AS act_city FROM lm QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date DESC, message_id DESC NULLS LAST, zone_id DESC, lat DESC, lon DESC) = 1),
home AS (SELECT user_id, city AS home_city FROM st WHERE days >= 1 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY stay_no DESC) = 1),
travel AS (SELECT user_id, count(*) AS travel_count, list(to_city ORDER BY seq) AS travel_array FROM ch GROUP BY user_id),
la AS (
    SELECT user_id, t AS time, 'Australia/' || city AS timezone, timezone(tz, timezone('UTC', t)) AS local_time
    FROM (SELECT *, CASE WHEN regexp_full_match(datetime_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?') THEN TRY_CAST(replace(datetime_text, 'T', ' ') AS TIMESTAMP) END AS t FROM lm) AS x
    WHERE t IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY t DESC, date DESC, message_id DESC NULLS LAST, zone_id DESC, lat DESC, lon DESC) = 1
)
SELECT s.user_id, act.act_city, home.home_city, travel.travel_count, travel.travel_array, la.time, la.timezone, la.local_time
FROM senders AS s
LEFT JOIN act USING (user_id) LEFT JOIN home USING (user_id)
LEFT JOIN travel USING (user_id) LEFT JOIN la USING (user_id)
