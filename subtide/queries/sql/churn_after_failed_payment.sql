SELECT
    payment_method, is_failed IS TRUE AS failed, count(*) AS attempts,
    count(DISTINCT subscriber_id) AS subscribers,
    count(*) FILTER (churn_date - transaction_date BETWEEN 0 AND 30) AS followed_by_churn,
    100 * followed_by_churn / attempts AS churn_rate_pct
FROM unique_payments
JOIN subscriber_dimension USING (subscriber_id)
WHERE is_retry IS NOT TRUE AND DATE '2025-03-01' - transaction_date >= 30
    AND conversion_date <= transaction_date AND (churn_date IS NULL OR churn_date >= transaction_date)
GROUP BY 1, 2
