SELECT month, round(sum(mrr::DECIMAL(27, 9)), 2)::DOUBLE AS mrr
FROM gold_mrr_monthly
WHERE month = (SELECT max(month) FROM gold_mrr_monthly)
GROUP BY month
