WITH sent AS (
    SELECT event.message_id AS id, event.message_from AS user_id FROM geo_events WHERE event_type = 'message' AND event.message_from IS NOT NULL
),
reactions AS (
    SELECT event.message_id AS id, event.reaction_from AS reactor, lower(event.reaction_type) AS kind FROM geo_events WHERE event_type = 'reaction'
),
users AS (SELECT user_id FROM sent UNION SELECT reactor FROM reactions WHERE reactor IS NOT NULL),
messages AS (SELECT user_id, count(*) AS n FROM sent GROUP BY user_id),
drawn AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (kind = 'like') AS likes, count(*) FILTER (kind = 'dislike') AS dislikes, count(DISTINCT reactor) AS reactors
    FROM (SELECT DISTINCT id, user_id FROM sent) AS s JOIN reactions USING (id) GROUP BY user_id
),
given AS (SELECT reactor AS user_id, count(*) AS n FROM reactions GROUP BY reactor)
SELECT user_id, coalesce(messages.n, 0) AS messages, coalesce(drawn.n, 0) AS reactions_received, coalesce(likes, 0) AS likes,
       coalesce(dislikes, 0) AS dislikes, coalesce(reactors, 0) AS reactors, coalesce(given.n, 0) AS reactions_given
FROM users LEFT JOIN messages USING (user_id) LEFT JOIN drawn USING (user_id) LEFT JOIN given USING (user_id)
