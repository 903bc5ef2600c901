SELECT
    segment, plan_type, count(*) AS total_subscribers, count(*) FILTER (status = 'churned') AS churned_count,
    round((100 * churned_count / total_subscribers)::DECIMAL(38, 10), 2)::DOUBLE AS churn_rate_pct,
    round(avg(monthly_amount::DECIMAL(27, 9))::DECIMAL(38, 10), 2)::DOUBLE AS avg_monthly_amount
FROM silver_subscribers
WHERE is_converted
GROUP BY segment, plan_type
