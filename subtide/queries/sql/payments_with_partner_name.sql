SELECT p.transaction_id, p.subscriber_id, p.partner_id, n.partner_name, p.transaction_date, p.revenue
FROM silver_transactions p
LEFT JOIN partner_lookup n ON n.subscriber_id = p.subscriber_id
