WITH leavers AS (
    SELECT *, lower(trim(coalesce(churn_reason, ''), ' ')) AS text
    FROM silver_subscribers
    WHERE is_converted AND status = 'churned'
)
SELECT
    segment,
    CASE
        WHEN text IN ('price', 'content', 'competitor', 'inactive', 'payment_failed') THEN text
        WHEN text = '' THEN 'unknown'
        ELSE 'other'
    END AS reason,
    count(*) AS churned_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share_pct,
    coalesce(sum(monthly_amount::DECIMAL(27, 9)), 0)::DOUBLE AS lost_amount,
    quantile_cont(churn_date - conversion_date, 0.5) FILTER (churn_date >= conversion_date)
        AS median_tenure_days
FROM leavers
GROUP BY 1, 2
