SELECT
    partner_id, month, count(*) AS attempts, count(*) FILTER (is_failed) AS failures,
    coalesce(sum(amount) FILTER (is_failed), 0)::DOUBLE AS failed_amount,
    100 * failures / attempts AS failure_rate_pct, 20 * failures > attempts AS is_alert,
    first(payment_method ORDER BY method_failures DESC, payment_method)
        FILTER (is_failed AND payment_method IS NOT NULL) AS top_failed_method
FROM (
    SELECT *, count_if(is_failed) OVER (PARTITION BY partner_id, month, payment_method) AS method_failures
    FROM exact_payments
)
GROUP BY partner_id, month
