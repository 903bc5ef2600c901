WITH facts AS (
    SELECT
        'fact_transactions' AS fact_table, transaction_id AS id, subscriber_id, transaction_date AS day,
        revenue::DECIMAL(27, 9) AS measure
    FROM updated_payments
    UNION
    SELECT 'fact_email_events', event_id, subscriber_id, sent_date, engagement_score FROM silver_email_events
), placed AS (
    SELECT f.*, max(version) FILTER (day >= coalesce(valid_from::DATE, day)) AS version
    FROM facts f
    LEFT JOIN subscriber_history h USING (subscriber_id)
    GROUP BY ALL
)
SELECT
    fact_table, date_trunc('month', day)::DATE AS month, version IS NOT NULL AS is_known, status, plan_type,
    count(*) AS fact_rows, count(DISTINCT [h.subscriber_id, h.version::VARCHAR]) AS members,
    coalesce(sum(measure), 0)::DOUBLE AS measure_total
FROM placed
LEFT JOIN subscriber_history h USING (subscriber_id, version)
GROUP BY ALL
