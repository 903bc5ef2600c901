SELECT
    subscriber_id, acquisition_date AS window_start, least(churn_date, DATE '2025-03-01') AS window_end,
    (window_end - window_start)::INT AS window_days
FROM silver_subscribers
WHERE window_start < window_end
