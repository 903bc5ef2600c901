SELECT
    acquisition_channel, (row_number() OVER ranking)::INT AS position, subscriber_id, lifetime_revenue,
    100 * lifetime_revenue / nullif(sum(money) OVER channel, 0) AS share_pct,
    100 * (sum(money) OVER ranking)::DOUBLE / nullif(sum(money) OVER channel, 0) AS cumulative_share_pct,
    quantile_cont(lifetime_revenue, 0.5) OVER channel AS channel_median
FROM subscriber_dimension
JOIN (SELECT *, lifetime_revenue::DECIMAL(27, 9) AS money FROM subscriber_ltv) USING (subscriber_id)
WHERE is_converted AND lifetime_revenue IS NOT NULL
WINDOW
    channel AS (PARTITION BY acquisition_channel),
    ranking AS (PARTITION BY acquisition_channel ORDER BY money DESC, subscriber_id)
QUALIFY position <= 10
