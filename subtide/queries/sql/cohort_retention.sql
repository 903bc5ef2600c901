SELECT
    partner_id, cohort_month, date_diff('month', cohort_month, month)::INT AS age_months,
    count(*) AS cohort_size,
    count(*) FILTER (churn_date IS NULL OR churn_date > month_end) AS retained,
    count(has_read) FILTER (churn_date IS NULL OR churn_date > month_end) AS engaged,
    100 * retained / cohort_size AS retention_pct
FROM started_subscriptions
JOIN reporting_months ON conversion_date <= month_end
LEFT JOIN (
    SELECT DISTINCT subscriber_id, date_trunc('month', sent_date)::DATE AS month, true AS has_read
    FROM silver_email_events
    WHERE engagement_score > 0
) USING (subscriber_id, month)
GROUP BY 1, 2, 3
