SELECT * EXCLUDE (update_id, exported_at, raw), '2025-03-01T00:00:00+00:00' AS _ingested_at
FROM typed_subscriber_rows
WHERE update_id IS NULL
