SELECT * EXCLUDE (update_id, exported_at, raw), count(*) OVER (PARTITION BY subscriber_id) AS source_rows
FROM typed_subscriber_rows
WHERE update_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY subscriber_id
    ORDER BY
        churn_date DESC, conversion_date DESC, raw.partner_id DESC, raw.partner_name DESC,
        raw.acquisition_channel DESC, raw.acquisition_date DESC, raw.conversion_date DESC,
        raw.plan_type DESC, raw.monthly_amount DESC, raw.status DESC, raw.churn_date DESC,
        raw.churn_reason DESC, raw.country DESC
) = 1
