SELECT
    pressure AS recent_emails, count(*) AS emails_sent, count(DISTINCT subscriber_id) AS recipients,
    avg(engagement_score) AS avg_engagement_score, avg(if(unsubscribed, 1, 0)) AS unsubscribe_rate
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY subscriber_id ORDER BY sent_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS pressure
    FROM (SELECT DISTINCT ON (event_id) * FROM silver_email_events)
    WHERE subscriber_id IS NOT NULL AND sent_date IS NOT NULL
)
GROUP BY ALL
