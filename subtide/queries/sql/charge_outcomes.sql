-- Which charges the failure prediction scores, and whether they failed.
SELECT transaction_id, is_failed IS TRUE AS failed
FROM unique_payments
WHERE is_retry IS NOT TRUE AND transaction_date >= DATE '2024-12-01'
