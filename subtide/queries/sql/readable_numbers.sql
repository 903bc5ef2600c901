-- Every amount text of the exports that can be read, with its value.
SELECT text, try_cast(text AS DOUBLE) AS number
FROM (
    SELECT monthly_amount AS text FROM subscribers_raw
    UNION SELECT monthly_amount FROM subscriber_updates
    UNION SELECT amount FROM transactions_raw
    UNION SELECT amount FROM transaction_updates
)
WHERE regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(number)
