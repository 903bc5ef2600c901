SELECT
    partner_id, month, count(*) FILTER (is_running) AS subscriptions,
    coalesce(fsum(monthly_amount * 30 / coalesce(period, 365)) FILTER (is_running), 0) AS committed_mrr
FROM (
    SELECT *, churn_date IS NULL OR churn_date > month_end AS is_running
    FROM subscriber_dimension
    JOIN reporting_months ON conversion_date <= month_end
    WHERE (churn_date < conversion_date) IS NOT TRUE
)
LEFT JOIN plan_terms USING (plan_type)
GROUP BY partner_id, month
