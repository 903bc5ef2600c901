WITH export_rows AS (
    SELECT 'subscribers_raw' AS table_name, subscriber_id, partner_id, [*COLUMNS(*)] AS fields
    FROM subscribers_raw
    UNION ALL SELECT 'email_events_raw', subscriber_id, partner_id, [*COLUMNS(*)] FROM email_events_raw
    UNION ALL SELECT 'transactions_raw', subscriber_id, partner_id, [*COLUMNS(*)] FROM transactions_raw
), per_key AS (
    SELECT
        table_name, count(*) AS row_count, count(*) - count(DISTINCT fields) AS repeated_rows,
        (count(DISTINCT fields) > 1)::INT AS conflicting_keys,
        count(*) FILTER (subscriber_id IS NULL) AS null_subscriber_rows,
        count(subscriber_id) FILTER (is_listed IS NULL) AS orphan_rows,
        count(*) FILTER (partner_name IS NULL) AS unknown_partner_rows,
        count(partner_id) FILTER (is_listed AND is_listed_there IS NULL) AS partner_mismatch_rows
    FROM export_rows
    LEFT JOIN (SELECT DISTINCT subscriber_id, true AS is_listed FROM subscribers_raw) USING (subscriber_id)
    LEFT JOIN (SELECT DISTINCT subscriber_id, partner_id, true AS is_listed_there FROM subscribers_raw)
        USING (subscriber_id, partner_id)
    LEFT JOIN partners USING (partner_id)
    GROUP BY table_name, fields[1]
)
SELECT table_name, sum(COLUMNS(* EXCLUDE (table_name)))::BIGINT FROM per_key GROUP BY table_name
