SELECT
    subscriber_id, status AS recorded_status, derived AS status,
    if(derived = 'lead', NULL, plan_type) AS plan_type,
    if(derived = 'lead', 0, price) AS monthly_amount,
    if(derived = 'churned', churn_date, NULL) AS churn_date,
    if(derived = 'churned', churn_reason, NULL) AS churn_reason
FROM (
    SELECT *, if(is_converted, if(churn_date IS NULL, 'active', 'churned'), 'lead') AS derived
    FROM silver_subscribers
)
LEFT JOIN plan_terms USING (plan_type)
