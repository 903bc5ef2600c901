-- Payment rows of the full export (update_id is null) and of the nightly updates, cleaned.
SELECT
    transaction_id, subscriber_id, partner_id, day AS transaction_date, number AS amount,
    status, payment_method, plan_type,
    r.is_retry ILIKE 'true' AS is_retry,
    status ILIKE 'failed' AS is_failed,
    if(is_failed, 0, number) AS revenue,
    update_id, exported_at
FROM (FROM transactions_raw UNION ALL BY NAME FROM transaction_updates) r
LEFT JOIN readable_dates d ON d.text = r.transaction_date
LEFT JOIN readable_numbers n ON n.text = r.amount
