-- Which leads are scored, and whether they converted.
SELECT subscriber_id, coalesce(conversion_date - acquisition_date <= 60, false) AS converted
FROM subscriber_dimension
WHERE (NOT is_converted OR conversion_date - acquisition_date > 7)
    AND acquisition_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
