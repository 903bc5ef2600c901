SELECT subscriber_id, acquisition_channel, segment, lifetime_revenue
FROM silver_subscribers
JOIN subscriber_ltv USING (subscriber_id)
WHERE is_converted
