WITH m AS (
    SELECT DISTINCT event.message_from AS user_id, CAST(date_trunc('month', date) AS DATE) AS month FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL
),
c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS users FROM c GROUP BY cohort),
months AS (
    SELECT CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month FROM m
)
SELECT cohort, months.month AS month, users, count(m.user_id) AS active, count(m.user_id) / users AS share
FROM sizes JOIN months ON months.month >= cohort JOIN c USING (cohort) LEFT JOIN m ON m.user_id = c.user_id AND m.month = months.month
GROUP BY cohort, months.month, users
