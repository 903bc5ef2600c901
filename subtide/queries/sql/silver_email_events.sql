SELECT
    *,
    greatest(2 * clicked::INT, opened::INT, 0) AS engagement_score,
    '2025-03-01T00:00:00+00:00' AS _ingested_at
FROM (
    SELECT
        event_id, subscriber_id, partner_id, day AS sent_date, email_type,
        COLUMNS(['opened', 'clicked', 'unsubscribed']) ILIKE 'true'
    FROM email_events_raw
    LEFT JOIN readable_dates ON text = sent_date
)
