SELECT
    segment, ((churn_date - sent_date) // 7)::INT AS weeks_before, count(*) AS emails,
    count(DISTINCT subscriber_id) AS subscribers, avg(opened::INT) AS open_rate,
    avg(engagement_score) AS avg_engagement_score
FROM subscriber_dimension
JOIN silver_email_events USING (subscriber_id)
WHERE is_converted AND status = 'churned' AND sent_date <= churn_date
GROUP BY ALL
