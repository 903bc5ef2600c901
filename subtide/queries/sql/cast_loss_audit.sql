WITH cells AS (
    SELECT
        'subscribers_raw' AS table_name,
        unnest(['acquisition_date', 'conversion_date', 'churn_date', 'monthly_amount']) AS column_name,
        unnest([acquisition_date, conversion_date, churn_date, monthly_amount]) AS text
    FROM subscribers_raw
    UNION ALL
    SELECT
        'email_events_raw', unnest(['sent_date', 'opened', 'clicked', 'unsubscribed']),
        unnest([sent_date, opened, clicked, unsubscribed])
    FROM email_events_raw
    UNION ALL
    SELECT
        'transactions_raw', unnest(['transaction_date', 'amount', 'is_retry']),
        unnest([transaction_date, amount, is_retry])
    FROM transactions_raw
), texts AS (
    SELECT
        table_name, column_name, text, count(*) AS n,
        CASE
            WHEN coalesce(text, '') = '' THEN 'missing'
            WHEN column_name LIKE '%date' THEN if(day IS NULL, 'lost', 'valid')
            WHEN column_name LIKE '%amount' THEN if(number IS NULL, 'lost', 'valid')
            ELSE if(lower(text) IN ('true', 'false'), 'valid', 'lost')
        END AS fate
    FROM cells
    LEFT JOIN readable_dates USING (text)
    LEFT JOIN readable_numbers USING (text)
    GROUP BY ALL
)
SELECT
    table_name, column_name,
    sum(if(fate = 'valid', n, 0))::BIGINT AS valid_count,
    sum(if(fate = 'missing', n, 0))::BIGINT AS missing_count,
    sum(if(fate = 'lost', n, 0))::BIGINT AS lost_count,
    first(text ORDER BY n DESC, text) FILTER (fate = 'lost') AS top_lost_value
FROM texts
GROUP BY ALL
