SELECT
    partner_id, month,
    count(*) FILTER (conversion_date < month AND (churn_date < month) IS NOT TRUE) AS opening,
    count(*) FILTER (conversion_date >= month) AS joined,
    count(*) FILTER (churn_date BETWEEN month AND month_end) AS churned,
    opening + joined - churned AS closing,
    100 * count(*) FILTER (conversion_date < month AND churn_date BETWEEN month AND month_end)
        / nullif(opening, 0) AS churn_rate_pct
FROM started_subscriptions
JOIN reporting_months ON conversion_date <= month_end
GROUP BY partner_id, month
