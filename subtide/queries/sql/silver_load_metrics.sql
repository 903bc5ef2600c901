SELECT
    count(*) AS subscribers,
    (SELECT count(*) FROM email_events_raw) AS email_events,
    (SELECT count(*) FROM transactions_raw) AS transactions,
    count(*) FILTER (segment = 'premium') AS premium_count,
    count(*) FILTER (segment = 'standard') AS standard_count,
    count(*) FILTER (segment = 'basic') AS basic_count,
    (FROM average_engagement) AS avg_engagement_score,
    (FROM payment_failure_rate) AS failure_rate_pct
FROM silver_subscribers
