SELECT subscriber_id, violation, count(*) AS source_rows
FROM (
    SELECT
        subscriber_id,
        conversion_date < acquisition_date AS converted_before_acquired,
        churn_date < conversion_date AS churned_before_converted,
        status = 'churned' AND churn_date IS NULL AS churned_without_date,
        status = 'active' AND churn_date < DATE '2025-03-01' AS active_after_churn,
        status = 'lead' AND is_converted AS converted_lead,
        NOT is_converted AND subscriber_id IN (SELECT subscriber_id FROM silver_transactions WHERE revenue > 0)
            AS paying_unconverted,
        coalesce(status, '') NOT IN ('lead', 'active', 'churned') AS unknown_status
    FROM silver_subscribers
) UNPIVOT (is_broken FOR violation IN (COLUMNS(* EXCLUDE (subscriber_id))))
WHERE is_broken
GROUP BY ALL
