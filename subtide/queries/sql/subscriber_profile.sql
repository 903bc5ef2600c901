SELECT
    subscriber_id, partner_id, status, segment,
    coalesce(emails, 0) AS emails_received, open_rate, last_engaged_date,
    coalesce(opted_out, false) AS has_unsubscribed,
    coalesce(payments, 0) AS payment_rows, coalesce(failures, 0) AS failed_payments,
    lifetime_revenue, last_paid_date
FROM subscriber_dimension
LEFT JOIN (
    SELECT
        subscriber_id, count(*) AS emails, avg(opened::INT) AS open_rate, max(unsubscribed) AS opted_out,
        max(sent_date) FILTER (opened OR clicked) AS last_engaged_date
    FROM silver_email_events
    GROUP BY ALL
) USING (subscriber_id)
LEFT JOIN (
    SELECT
        subscriber_id, count(*) AS payments, count(*) FILTER (is_failed) AS failures,
        sum(revenue)::DOUBLE AS lifetime_revenue, max(transaction_date) FILTER (revenue > 0) AS last_paid_date
    FROM exact_payments
    GROUP BY ALL
) USING (subscriber_id)
