SELECT
    nullif(count(*), 0) AS converted_subscribers,
    sum((status IS NOT DISTINCT FROM 'churned')::INT)::BIGINT AS churned_subscribers,
    round((100 * churned_subscribers / converted_subscribers)::DECIMAL(38, 10), 2)::DOUBLE AS churn_rate_pct
FROM silver_subscribers
WHERE is_converted
