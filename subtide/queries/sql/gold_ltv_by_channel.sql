SELECT acquisition_channel, subscribers, round(COLUMNS('_ltv$')::DECIMAL(38, 9), 2)::DOUBLE
FROM (
    SELECT
        acquisition_channel, count(DISTINCT subscriber_id) AS subscribers,
        favg(lifetime_revenue) AS avg_ltv, quantile_cont(lifetime_revenue, 0.5) AS median_ltv,
        max(lifetime_revenue) AS max_ltv, min(lifetime_revenue) AS min_ltv
    FROM subscribers_with_ltv
    GROUP BY ALL
)
