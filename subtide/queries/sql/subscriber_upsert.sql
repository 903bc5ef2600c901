SELECT * EXCLUDE (source_rows, raw, exported_at, update_id), update_id AS last_update_id
FROM (FROM subscriber_dimension UNION ALL BY NAME FROM typed_subscriber_rows WHERE update_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY subscriber_id ORDER BY exported_at DESC NULLS LAST, update_id DESC
) = 1
