SELECT DISTINCT event.message_from AS user_id FROM geo_events
WHERE event_type = 'message' AND event.message_from IS NOT NULL
