SELECT *, round(q1_churn - q4_churn, 2) AS gap_pts
FROM (
    SELECT
        (SELECT churn_rate_pct FROM gold_email_churn_correlation WHERE open_rate_quartile = 1) AS q1_churn,
        (SELECT churn_rate_pct FROM gold_email_churn_correlation WHERE open_rate_quartile = 4) AS q4_churn
)
