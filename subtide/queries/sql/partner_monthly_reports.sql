SELECT
    partner_id, date_trunc('month', day)::DATE AS month, partner_name,
    count(*) FILTER (kind = 'acquired') AS acquired,
    count(*) FILTER (kind = 'converted') AS converted,
    count(*) FILTER (kind = 'churned') AS churned,
    count(*) FILTER (kind = 'email') AS emails_sent,
    avg(opened::INT) AS open_rate,
    coalesce(sum(revenue), 0)::DOUBLE AS collected,
    coalesce(sum(amount) FILTER (is_failed), 0)::DOUBLE AS failed_amount
FROM (
    SELECT
        partner_id, unnest(['acquired', 'converted', 'churned']) AS kind,
        unnest([acquisition_date, conversion_date, churn_date]) AS day
    FROM silver_subscribers
    UNION ALL BY NAME SELECT partner_id, 'email' AS kind, sent_date AS day, opened FROM silver_email_events
    UNION ALL BY NAME SELECT partner_id, transaction_date AS day, revenue, amount, is_failed FROM exact_payments
)
JOIN partners USING (partner_id)
WHERE day IS NOT NULL
GROUP BY ALL
