SELECT event.user AS subscriber, event.subscription_channel AS channel, count(*) AS subscriptions
FROM geo_events WHERE event.user IS NOT NULL AND event.subscription_channel IS NOT NULL GROUP BY ALL
