-- Each payment in its newest state.
SELECT * EXCLUDE (update_id, exported_at), update_id AS last_update_id
FROM typed_payment_rows
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY exported_at DESC NULLS LAST, update_id DESC
) = 1
