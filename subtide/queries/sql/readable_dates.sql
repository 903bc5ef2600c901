-- Every date text of the exports that can be read, with its day.
SELECT text, try_cast(regexp_replace(text, '^ *(\d+).(\d+).(\d+).*', '\1-\2-\3') AS DATE) AS day
FROM (
    SELECT unnest([acquisition_date, conversion_date, churn_date]) AS text FROM subscribers_raw
    UNION SELECT unnest([acquisition_date, conversion_date, churn_date]) FROM subscriber_updates
    UNION SELECT sent_date FROM email_events_raw
    UNION SELECT transaction_date FROM transactions_raw
    UNION SELECT transaction_date FROM transaction_updates
    UNION SELECT assigned_date FROM reengagement_trial
)
WHERE NOT starts_with(trim(text), '0000') AND regexp_full_match(
    text,
    ' *\d{4}(-\d\d?-|/\d\d?/| \d\d? )\d\d?'
    || '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)? *'
)
