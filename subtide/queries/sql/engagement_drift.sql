SELECT
    subscriber_id, count(recent) AS recent_emails, count(earlier) AS earlier_emails,
    avg(recent) AS recent_score, avg(earlier) AS earlier_score,
    recent_emails >= 5 AND earlier_emails >= 5 AND 2 * sum(recent) * earlier_emails < sum(earlier) * recent_emails
        AS is_drifting
FROM subscriber_dimension
LEFT JOIN (
    SELECT
        subscriber_id,
        if(sent_date BETWEEN DATE '2024-12-02' AND DATE '2025-03-01', engagement_score, NULL) AS recent,
        if(sent_date < DATE '2024-12-02', engagement_score, NULL) AS earlier
    FROM silver_email_events
) USING (subscriber_id)
WHERE status = 'active'
GROUP BY subscriber_id
