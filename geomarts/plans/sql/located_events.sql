SELECT event_type, date, event.message_id AS message_id, event.message_from AS message_from,
       event.message_to AS message_to, event.user AS subscriber, event.subscription_channel AS subscription_channel, lat, lon
FROM geo_events WHERE lat IS NOT NULL AND lon IS NOT NULL
