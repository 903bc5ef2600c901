-- The partners and months that are forecast, with the baseline and what was collected.
SELECT
    partner_id, target,
    sum(if(month = DATE '2024-11-01', revenue, 0))::DOUBLE AS baseline_mrr,
    sum(if(month = target, revenue, 0))::DOUBLE AS actual_mrr
FROM (SELECT *, unnest([DATE '2024-12-01', DATE '2025-01-01', DATE '2025-02-01']) AS target FROM exact_payments)
WHERE revenue > 0 AND partner_id IS NOT NULL
GROUP BY partner_id, target
HAVING min(month) < DATE '2024-12-01'
