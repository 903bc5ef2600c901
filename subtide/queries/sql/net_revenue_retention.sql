SELECT
    partner_id, count(*) AS base_payers, count(*) FILTER (later > 0) AS retained_payers,
    sum(earlier)::DOUBLE AS base_revenue,
    100 * sum(least(earlier, later))::DOUBLE / base_revenue AS gross_retention_pct,
    100 * sum(later)::DOUBLE / base_revenue AS net_retention_pct
FROM (
    SELECT
        partner_id, subscriber_id,
        sum(if(transaction_date BETWEEN DATE '2023-03-02' AND DATE '2024-02-29', revenue, 0)) AS earlier,
        sum(if(transaction_date BETWEEN DATE '2024-03-01' AND DATE '2025-02-28', revenue, 0)) AS later
    FROM exact_payments
    WHERE revenue > 0 AND subscriber_id IS NOT NULL
    GROUP BY ALL
)
WHERE earlier > 0
GROUP BY partner_id
