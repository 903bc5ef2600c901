SELECT
    subscriber_id, partner_id, plan_type,
    unnest(generate_series(
        conversion_date, least(churn_date, DATE '2025-03-01'), to_days(coalesce(period, 365))
    ))::DATE AS due_date,
    monthly_amount AS amount
FROM silver_subscribers
LEFT JOIN plan_terms USING (plan_type)
