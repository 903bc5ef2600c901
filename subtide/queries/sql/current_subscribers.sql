-- Everyone who is subscribed on the export date.
SELECT subscriber_id
FROM subscriber_dimension
WHERE conversion_date <= DATE '2025-03-01' AND coalesce(churn_date > DATE '2025-03-01', true)
