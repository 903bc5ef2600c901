WITH renewals AS (
    SELECT
        *,
        unnest(generate_series(conversion_date + period, DATE '2025-03-01', to_days(period)))::DATE AS day
    FROM started_subscriptions
    JOIN plan_terms USING (plan_type)
)
SELECT
    plan_type, ((day - conversion_date) // period)::INT AS renewal_number, count(*) AS eligible,
    count(*) FILTER (churn_date IS NULL OR churn_date >= day) AS renewed,
    count(*) FILTER (churn_date - day BETWEEN 0 AND 14) AS left_soon_after,
    100 * renewed / eligible AS renewal_rate_pct
FROM renewals
WHERE churn_date IS NULL OR churn_date >= day - period
GROUP BY 1, 2
