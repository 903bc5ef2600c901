WITH paid AS (
    SELECT partner_id, subscriber_id, month, revenue
    FROM exact_payments
    WHERE revenue > 0 AND subscriber_id IS NOT NULL AND month IS NOT NULL
), payers AS (
    SELECT
        partner_id, month, sum(earlier) AS earlier, sum(later) AS later,
        month = min(month) OVER (PARTITION BY partner_id, subscriber_id) AS is_first
    FROM (
        SELECT partner_id, subscriber_id, month, 0 AS earlier, revenue AS later FROM paid
        UNION ALL
        SELECT partner_id, subscriber_id, (month + INTERVAL 1 MONTH)::DATE, revenue, 0 FROM paid
    )
    GROUP BY partner_id, subscriber_id, month
)
SELECT
    partner_id, month,
    sum(earlier)::DOUBLE AS opening_mrr,
    sum(if(is_first, later, 0))::DOUBLE AS new_mrr,
    sum(if(NOT is_first AND earlier = 0, later, 0))::DOUBLE AS returning_mrr,
    sum(if(earlier > 0 AND later > earlier, later - earlier, 0))::DOUBLE AS expansion_mrr,
    sum(if(later > 0 AND later < earlier, earlier - later, 0))::DOUBLE AS contraction_mrr,
    sum(if(later = 0, earlier, 0))::DOUBLE AS lapsed_mrr,
    sum(later)::DOUBLE AS closing_mrr
FROM payers
WHERE month <= (SELECT max(month) FROM paid)
GROUP BY ALL
