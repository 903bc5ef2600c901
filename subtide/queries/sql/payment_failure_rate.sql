SELECT round((100 * count_if(is_failed) / count(*))::DECIMAL(38, 12), 2)::DOUBLE AS failure_rate_pct
FROM silver_transactions
