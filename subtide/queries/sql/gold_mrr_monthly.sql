SELECT *, round((mrr / nullif(active_subscribers, 0))::DECIMAL(38, 10), 2)::DOUBLE AS arpu
FROM (
    SELECT
        date_trunc('month', transaction_date)::DATE AS month, partner_id, max(partner_name) AS partner_name,
        count(DISTINCT subscriber_id) AS active_subscribers, sum(revenue::DECIMAL(27, 9))::DOUBLE AS mrr
    FROM payments_with_partner_name
    WHERE revenue > 0
    GROUP BY ALL
)
