SELECT
    transaction_id, subscriber_id, p.partner_id, transaction_date, revenue::DOUBLE AS revenue,
    (transaction_date - churn_date)::INT AS days_after_churn
FROM unique_payments p
JOIN subscriber_dimension USING (subscriber_id)
WHERE revenue > 0 AND is_retry IS NOT TRUE AND transaction_date > churn_date
