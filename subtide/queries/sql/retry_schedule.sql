SELECT
    transaction_id, subscriber_id, partner_id, transaction_date AS attempt_date, amount, payment_method,
    plan_type, false AS is_retry
FROM silver_transactions t
WHERE t.is_retry IS NOT TRUE
UNION ALL
SELECT transaction_id, subscriber_id, partner_id, transaction_date + 3, amount, payment_method, plan_type, true
FROM silver_transactions
WHERE is_retry IS NOT TRUE AND is_failed
