WITH charges AS (
    SELECT
        *,
        unnest(generate_series(conversion_date, DATE '2026-03-01', to_days(period)))::DATE - DATE '2025-03-01'
            AS days_ahead
    FROM (SELECT *, row_number() OVER () AS row_id FROM subscriber_hazards)
    WHERE status = 'active' AND monthly_amount IS NOT NULL AND monthly_hazard IS NOT NULL
)
SELECT
    partner_id, segment, count(DISTINCT row_id) AS subscribers, count(*) AS charges,
    fsum(monthly_amount) AS scheduled_revenue,
    fsum(monthly_amount * pow(1 - monthly_hazard, days_ahead / 30)) AS expected_revenue,
    scheduled_revenue - expected_revenue AS at_risk_revenue
FROM charges
WHERE days_ahead BETWEEN 1 AND 365
GROUP BY partner_id, segment
