SELECT
    nullif(transaction_id, '') AS transaction_id, nullif(subscriber_id, '') AS subscriber_id,
    nullif(partner_id, '') AS partner_id, transaction_date::VARCHAR AS transaction_date, amount,
    nullif(status, '') AS status, nullif(payment_method, '') AS payment_method,
    nullif(plan_type, '') AS plan_type,
    CASE is_retry WHEN true THEN 'True' WHEN false THEN 'False' END AS is_retry
FROM silver_transactions
