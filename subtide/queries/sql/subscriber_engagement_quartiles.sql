SELECT
    subscriber_id, status, segment, plan_type, emails_received, open_rate,
    ntile(4) OVER (ORDER BY open_rate, subscriber_id, status, segment, plan_type) AS open_rate_quartile,
    -- Report labels of the four quartiles.
    [
        'Q1 - Très faible engagement (0–25 %)',
        'Q2 - Faible engagement (25–50 %)',
        'Q3 - Bon engagement (50–75 %)',
        'Q4 - Fort engagement (75–100 %)'
    ][open_rate_quartile] AS engagement_tier
FROM emailed_subscribers
