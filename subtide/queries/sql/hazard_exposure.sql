-- The cells that the churn rule's factors are fitted on.
SELECT
    plan_type,
    if(acquisition_channel IN ('paid_social', 'email_campaign', 'referral'), acquisition_channel, 'other')
        AS channel_group,
    country IS DISTINCT FROM 'FR' AS is_abroad,
    sum(days) / 30 AS exposure_months, count(*) FILTER (churn_date <= DATE '2025-03-01') AS churned
FROM (SELECT *, least(churn_date, DATE '2025-03-01') - conversion_date AS days FROM silver_subscribers)
JOIN plan_terms USING (plan_type)
WHERE days > 0
GROUP BY ALL
