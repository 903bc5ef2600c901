WITH unmatched AS (
    SELECT
        subscriber_id AS raw_id,
        count(*) FILTER (origin = 'email') AS email_rows, count(*) FILTER (origin = 'payment') AS payment_rows
    FROM (
        SELECT subscriber_id, 'email' AS origin FROM email_events_raw
        UNION ALL SELECT subscriber_id, 'payment' FROM transactions_raw
    )
    ANTI JOIN subscribers_raw USING (subscriber_id)
    WHERE subscriber_id IS NOT NULL
    GROUP BY ALL
), numbers AS (
    SELECT *, if(regexp_full_match(raw_id, ' *([sS][uU][bB])?[0-9]+ *'), ltrim(trim(raw_id), 'sSuUbB0'), NULL)
        AS digits
    FROM unmatched
)
SELECT
    raw_id, 'SUB' || repeat('0', 6 - length(digits)) || digits AS canonical_id,
    (canonical_id IN (SELECT subscriber_id FROM subscribers_raw)) IS TRUE AS is_known, email_rows, payment_rows
FROM numbers
