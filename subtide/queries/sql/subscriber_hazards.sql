-- Silver subscribers with the risk that the standing churn rule gives them.
SELECT
    *,
    hazard
        * CASE acquisition_channel
            WHEN 'paid_social' THEN 1.4 WHEN 'email_campaign' THEN 0.8 WHEN 'referral' THEN 0.7 ELSE 1 END
        * if(country = 'FR', 1, 1.1) AS monthly_hazard,
    CASE WHEN hazard IS NOT NULL AND acquisition_date IS NOT NULL THEN
        least(0.85, 1 - pow(1 - monthly_hazard, greatest(1, (DATE '2025-03-01' - acquisition_date) / 30)))
    END AS cumulative_churn
FROM silver_subscribers
LEFT JOIN plan_terms USING (plan_type)
