SELECT
    acquisition_channel, date_trunc('month', conversion_date)::DATE AS cohort_month,
    date_diff('month', conversion_date, m.month)::INT AS age_months,
    count(DISTINCT d.subscriber_id) AS cohort_size,
    coalesce(sum(revenue), 0)::DOUBLE AS cumulative_revenue,
    cumulative_revenue / cohort_size AS cumulative_ltv
FROM subscriber_dimension d
JOIN reporting_months m ON d.conversion_date <= m.month_end
LEFT JOIN exact_payments p ON p.subscriber_id = d.subscriber_id AND p.transaction_date <= m.month_end
GROUP BY 1, 2, 3
