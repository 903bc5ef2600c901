WITH outcomes AS (
    SELECT
        f.transaction_id, f.partner_id, f.payment_method, f.amount, count(r.transaction_id) AS retries,
        min(r.transaction_date - f.transaction_date) FILTER (r.revenue > 0) AS delay
    FROM failed_first_attempts f
    LEFT JOIN (FROM unique_payments WHERE is_retry) r
        ON r.subscriber_id = f.subscriber_id AND r.amount = f.amount
        AND r.transaction_date BETWEEN f.transaction_date + 1 AND f.transaction_date + 14
    GROUP BY ALL
)
SELECT
    partner_id, payment_method, count(*) AS failures, count(*) FILTER (retries > 0) AS retried,
    count(delay) AS recovered,
    coalesce(sum(amount) FILTER (delay IS NOT NULL), 0)::DOUBLE AS recovered_amount,
    coalesce(sum(amount) FILTER (delay IS NULL), 0)::DOUBLE AS lost_amount,
    avg(delay) AS avg_days_to_recover
FROM outcomes
GROUP BY ALL
