SELECT
    open_rate_quartile, engagement_tier, count(*) AS subscribers,
    round(favg(100 * e.open_rate)::DECIMAL(38, 10), 2)::DOUBLE AS avg_open_rate_pct,
    round(favg(100 * e.click_rate)::DECIMAL(38, 10), 2)::DOUBLE AS avg_click_rate_pct,
    round(favg(e.avg_engagement_score)::DECIMAL(38, 10), 3)::DOUBLE AS avg_engagement_score,
    round(favg(e.emails_received)::DECIMAL(38, 10), 1)::DOUBLE AS avg_emails_received,
    count(*) FILTER (status = 'churned') AS churned_count,
    round((100 * churned_count / subscribers)::DECIMAL(38, 10), 2)::DOUBLE AS churn_rate_pct
FROM subscriber_engagement_quartiles
JOIN subscriber_email_stats e USING (subscriber_id)
GROUP BY open_rate_quartile, engagement_tier
