WITH charges AS (
    SELECT
        subscriber_id, monthly_amount AS amount_due, coalesce(period, 365) AS length,
        unnest(generate_series(conversion_date, least(churn_date, DATE '2025-03-01'), to_days(length)))::DATE
            AS due_date
    FROM subscriber_dimension
    LEFT JOIN plan_terms USING (plan_type)
)
SELECT
    c.subscriber_id, due_date, amount_due,
    count(transaction_id) AS payment_rows, count(*) FILTER (revenue > 0) AS paid_rows,
    coalesce(sum(revenue), 0)::DOUBLE AS collected,
    CASE
        WHEN payment_rows = 0 THEN 'unbilled'
        WHEN paid_rows = 0 THEN 'unpaid'
        WHEN paid_rows = 1 THEN 'paid'
        ELSE 'paid_repeatedly'
    END AS outcome
FROM charges c
LEFT JOIN unique_payments p
    ON p.subscriber_id = c.subscriber_id AND transaction_date >= due_date AND transaction_date < due_date + length
GROUP BY c.subscriber_id, due_date, amount_due
