WITH states AS (
    SELECT subscriber_id, exported_at, status, plan_type, monthly_amount
    FROM (FROM subscriber_dimension UNION ALL BY NAME FROM typed_subscriber_rows WHERE update_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, exported_at ORDER BY update_id DESC) = 1
), openings AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY subscriber_id ORDER BY exported_at NULLS FIRST)
    QUALIFY row_number() OVER w = 1
        OR status IS DISTINCT FROM lag(status) OVER w
        OR plan_type IS DISTINCT FROM lag(plan_type) OVER w
        OR monthly_amount IS DISTINCT FROM lag(monthly_amount) OVER w
)
SELECT
    subscriber_id, (row_number() OVER w)::INT AS version, status, plan_type, monthly_amount,
    exported_at AS valid_from, lead(exported_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW w AS (PARTITION BY subscriber_id ORDER BY exported_at NULLS FIRST)
