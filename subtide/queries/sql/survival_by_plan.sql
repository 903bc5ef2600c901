WITH tenures AS (
    SELECT
        plan_type, coalesce(churn_date <= DATE '2025-03-01', false) AS has_left,
        (if(has_left, churn_date, DATE '2025-03-01') - conversion_date)::INT AS tenure_days
    FROM started_subscriptions
), risk AS (
    SELECT
        plan_type, tenure_days,
        (sum(count(*)) OVER (PARTITION BY plan_type ORDER BY tenure_days DESC))::BIGINT AS at_risk,
        count(*) FILTER (has_left) AS churned, count(*) FILTER (NOT has_left) AS censored
    FROM tenures
    GROUP BY plan_type, tenure_days
)
SELECT *, product((at_risk - churned) / at_risk) OVER (PARTITION BY plan_type ORDER BY tenure_days) AS survival
FROM risk
