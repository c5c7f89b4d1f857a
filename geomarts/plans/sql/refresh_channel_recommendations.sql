WITH m AS (
    SELECT event.message_from AS a, event.message_to AS b FROM geo_events
    WHERE event_type = 'message' AND event.message_from <> event.message_to
),
contacts AS (SELECT a AS user_id, b AS contact FROM m UNION SELECT b, a FROM m),
subs AS (
    SELECT DISTINCT event.user AS user_id, event.subscription_channel AS channel FROM geo_events
    WHERE event.user IS NOT NULL AND event.subscription_channel IS NOT NULL
),
found AS (
    SELECT c.user_id, channel, count(*) AS contacts FROM contacts AS c JOIN subs AS s ON s.user_id = c.contact
    WHERE (c.user_id, channel) NOT IN (SELECT (user_id, channel) FROM subs)
    GROUP BY c.user_id, channel
)
SELECT user_id, channel, contacts, row_number() OVER (PARTITION BY user_id ORDER BY contacts DESC, channel) AS rank FROM found
