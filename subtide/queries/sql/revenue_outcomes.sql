-- Whose revenue is predicted, with what they paid before and after the cutoff.
SELECT
    subscriber_id,
    coalesce(sum(revenue) FILTER (days_after BETWEEN -179 AND 0), 0)::DOUBLE AS past_revenue,
    coalesce(sum(revenue) FILTER (days_after BETWEEN 1 AND 180), 0)::DOUBLE AS actual_revenue
FROM subscriber_dimension
LEFT JOIN (SELECT *, transaction_date - DATE '2024-09-02' AS days_after FROM exact_payments)
    USING (subscriber_id)
WHERE conversion_date <= DATE '2024-09-02' AND coalesce(churn_date > DATE '2024-09-02', true)
GROUP BY subscriber_id
