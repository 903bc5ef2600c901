-- Who the churn prediction scores, and whether they left.
SELECT subscriber_id, coalesce(churn_date <= DATE '2025-03-01', false) AS churned
FROM subscriber_dimension
WHERE conversion_date <= DATE '2024-12-01' AND coalesce(churn_date > DATE '2024-12-01', true)
