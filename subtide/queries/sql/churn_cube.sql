SELECT
    grouping(partner_id, acquisition_channel, country, segment)::INT AS rolled_up,
    partner_id, acquisition_channel, country, segment,
    count(*) AS total_subscribers, count(*) FILTER (status = 'churned') AS churned_count,
    100 * churned_count / total_subscribers AS churn_rate_pct, favg(lifetime_revenue) AS avg_ltv
FROM silver_subscribers
LEFT JOIN subscriber_ltv USING (subscriber_id)
WHERE is_converted
GROUP BY CUBE (partner_id, acquisition_channel, country, segment)
HAVING count(*) > 0
