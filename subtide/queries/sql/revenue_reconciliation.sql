SELECT
    partner_id,
    coalesce(sum(amount) FILTER (status = 'success'), 0)::DOUBLE AS successful_amount,
    coalesce(sum(revenue) FILTER (status IS DISTINCT FROM 'success'), 0)::DOUBLE AS other_status_revenue,
    coalesce(sum(revenue) FILTER (revenue < 0), 0)::DOUBLE AS negative_revenue,
    coalesce(any_value(reported) - sum(revenue) FILTER (revenue > 0), 0)::DOUBLE AS overcounted_revenue,
    coalesce(any_value(reported), 0)::DOUBLE AS reported_revenue,
    coalesce(
        sum(revenue) FILTER (subscriber_id IN (SELECT subscriber_id FROM silver_subscribers WHERE is_converted)),
        0
    )::DOUBLE AS converted_revenue
FROM exact_payments
LEFT JOIN (
    SELECT partner_id AS reported_id, sum(mrr::DECIMAL(27, 9)) AS reported FROM gold_mrr_monthly GROUP BY ALL
) ON reported_id IS NOT DISTINCT FROM partner_id
GROUP BY partner_id
