SELECT *, date_trunc('month', conversion_date)::DATE AS cohort_month
FROM silver_subscribers
WHERE conversion_date < DATE '2025-03-01' AND (churn_date < conversion_date) IS NOT TRUE
