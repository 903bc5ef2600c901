SELECT round(sum(mrr::DECIMAL(27, 9)), 2)::DOUBLE AS total_revenue FROM gold_mrr_monthly
