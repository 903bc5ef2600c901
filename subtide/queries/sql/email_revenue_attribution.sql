WITH last_clicks AS (
    SELECT subscriber_id, sent_date, event_id, email_type, unnest(range(8))::INT AS days_before
    FROM (
        SELECT * FROM silver_email_events
        WHERE clicked
        QUALIFY row_number() OVER (PARTITION BY subscriber_id, sent_date ORDER BY event_id DESC) = 1
    )
)
SELECT transaction_id, partner_id, revenue::DOUBLE AS revenue, event_id, email_type, days_before
FROM unique_payments p
LEFT JOIN last_clicks c ON c.subscriber_id = p.subscriber_id AND sent_date + days_before = transaction_date
WHERE revenue > 0
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY days_before) = 1
