SELECT subscriber_id, partner_name FROM silver_subscribers GROUP BY ALL
