SELECT (row_number() OVER (ORDER BY total_mrr DESC, partner_name))::INT AS position, *
FROM (
    SELECT partner_name, round(sum(mrr::DECIMAL(27, 9)), 2)::DOUBLE AS total_mrr
    FROM gold_mrr_monthly
    GROUP BY ALL
)
QUALIFY position <= 3
