WITH days AS (
    SELECT
        partner_id, transaction_date, revenue, coalesce(period, 365) AS length,
        unnest(range(coalesce(period, 365)))::INT AS elapsed
    FROM exact_payments
    LEFT JOIN plan_terms USING (plan_type)
    WHERE revenue > 0 AND transaction_date IS NOT NULL
)
SELECT
    partner_id, date_trunc('month', day)::DATE AS month,
    sum(if(elapsed = 0, revenue, 0))::DOUBLE AS collected,
    fsum(revenue::DOUBLE / length) AS earned,
    fsum(if(day = last_day(day), revenue::DOUBLE * (length - 1 - elapsed) / length, 0)) AS deferred
FROM (SELECT *, transaction_date + elapsed AS day FROM days)
GROUP BY ALL
