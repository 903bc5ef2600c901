SELECT
    plan_type, floor(10 * cumulative_churn)::INT AS risk_band, count(*) AS subscribers,
    avg(cumulative_churn) AS expected_rate, avg(if(status = 'churned', 1, 0)) AS observed_rate,
    avg(pow(cumulative_churn - if(status = 'churned', 1, 0), 2)) AS brier_score
FROM subscriber_hazards
WHERE is_converted AND cumulative_churn IS NOT NULL
GROUP BY ALL
