WITH edges AS (
    SELECT DISTINCT event.user AS subscriber, event.subscription_channel AS channel FROM geo_events
    WHERE event.user IS NOT NULL AND event.subscription_channel IS NOT NULL
),
contacts AS (
    SELECT event.message_from AS a, event.message_to AS b FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
    UNION
    SELECT event.message_to AS a, event.message_from AS b FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
)
SELECT a AS user_left, b AS user_right FROM contacts
