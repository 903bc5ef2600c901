SELECT
    partner_id, open_rate_quartile, count(*) AS subscribers,
    min(open_rate) AS min_open_rate, max(open_rate) AS max_open_rate,
    count(*) FILTER (status = 'churned') AS churned_count, 100 * churned_count / subscribers AS churn_rate_pct
FROM (
    SELECT *, ntile(4) OVER (PARTITION BY partner_id ORDER BY open_rate, subscriber_id, status)
        AS open_rate_quartile
    FROM emailed_subscribers
)
GROUP BY partner_id, open_rate_quartile
