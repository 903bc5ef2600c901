SELECT
    acquisition_channel, date_trunc('month', acquisition_date)::DATE AS acquisition_month,
    count(*) AS acquired, count(*) FILTER (is_converted) AS converted,
    count(*) FILTER (is_converted AND pay_days >= 0) AS paid,
    count(*) FILTER (is_converted AND pay_days >= 2) AS paid_again,
    100 * converted / acquired AS conversion_rate_pct,
    quantile_cont(conversion_date - acquisition_date, 0.5) FILTER (conversion_date >= acquisition_date)
        AS median_days_to_convert
FROM silver_subscribers
LEFT JOIN (
    SELECT subscriber_id, count(DISTINCT transaction_date) AS pay_days
    FROM silver_transactions
    WHERE revenue > 0
    GROUP BY ALL
) USING (subscriber_id)
GROUP BY 1, 2
