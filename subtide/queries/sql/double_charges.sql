SELECT
    partner_id, subscriber_id, transaction_date, amount::DOUBLE AS amount, count(*) AS charges,
    (sum(revenue) - max(revenue))::DOUBLE AS excess_amount
FROM unique_payments
WHERE revenue > 0 AND is_retry IS NOT TRUE AND subscriber_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
