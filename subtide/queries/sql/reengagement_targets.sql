SELECT
    *,
    row_number() OVER (
        PARTITION BY partner_id ORDER BY open_rate_quartile, lifetime_revenue DESC, subscriber_id
    ) AS priority
FROM (
    SELECT
        subscriber_id, partner_id, min(open_rate_quartile) AS open_rate_quartile, open_rate,
        coalesce(l.lifetime_revenue, 0) AS lifetime_revenue
    FROM subscriber_dimension d
    JOIN subscriber_engagement_quartiles USING (subscriber_id)
    LEFT JOIN subscriber_ltv l USING (subscriber_id)
    ANTI JOIN (FROM silver_email_events WHERE unsubscribed) USING (subscriber_id)
    WHERE d.status = 'active'
    GROUP BY ALL
)
WHERE open_rate_quartile <= 2
