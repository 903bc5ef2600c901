SELECT * FROM silver_subscribers JOIN subscriber_email_stats USING (subscriber_id) WHERE is_converted
