WITH RECURSIVE retry_days AS (
    SELECT subscriber_id, amount, transaction_date, count(*) FILTER (revenue > 0) > 0 AS is_paid
    FROM unique_payments
    WHERE is_retry
    GROUP BY ALL
), chain AS (
    SELECT transaction_id, subscriber_id, amount, 0 AS rounds, false AS is_paid, transaction_date AS end_date
    FROM failed_first_attempts
    UNION ALL
    SELECT c.transaction_id, c.subscriber_id, c.amount, c.rounds + 1, r.is_paid, r.transaction_date
    FROM chain c
    JOIN retry_days r
        ON r.subscriber_id = c.subscriber_id AND r.amount = c.amount AND r.transaction_date = c.end_date + 3
    WHERE NOT c.is_paid
)
SELECT
    transaction_id, subscriber_id, amount::DOUBLE AS amount, rounds,
    CASE WHEN is_paid THEN 'recovered' WHEN rounds = 0 THEN 'never_retried' ELSE 'abandoned' END AS outcome,
    end_date
FROM chain
QUALIFY rounds = max(rounds) OVER (PARTITION BY transaction_id)
