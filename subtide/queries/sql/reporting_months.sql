-- Every month from the first conversion through the last one before the export date.
SELECT first_day::DATE AS month, last_day(first_day) AS month_end
FROM (
    SELECT unnest(
        generate_series(date_trunc('month', min(conversion_date)), DATE '2025-02-01', INTERVAL 1 MONTH)
    ) AS first_day
    FROM silver_subscribers
)
