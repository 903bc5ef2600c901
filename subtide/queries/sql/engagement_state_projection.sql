WITH RECURSIVE states AS (
    SELECT
        d.subscriber_id, segment, month,
        CASE
            WHEN churn_date <= month_end THEN 'churned'
            ELSE coalesce(['ignored', 'opened', 'clicked'][max(engagement_score) + 1], 'unmailed')
        END AS state
    FROM subscriber_dimension d
    JOIN reporting_months ON conversion_date <= month_end AND (churn_date < month) IS NOT TRUE
    LEFT JOIN silver_email_events e
        ON e.subscriber_id = d.subscriber_id AND date_trunc('month', sent_date) = month
    WHERE (churn_date < conversion_date) IS NOT TRUE
    GROUP BY d.subscriber_id, segment, month, month_end, churn_date
), moves AS (
    SELECT segment, state, target, count(*) / sum(count(*)) OVER (PARTITION BY segment, state) AS chance
    FROM (SELECT *, lead(state) OVER (PARTITION BY subscriber_id ORDER BY month) AS target FROM states)
    WHERE target IS NOT NULL
    GROUP BY segment, state, target
), projected AS (
    SELECT segment, 0 AS months_ahead, state, count(*)::DOUBLE AS people
    FROM states
    WHERE month = DATE '2025-02-01' AND state <> 'churned'
    GROUP BY segment, state
    UNION ALL
    SELECT segment, months_ahead + 1, coalesce(target, state), sum(people * coalesce(chance, 1))
    FROM projected
    LEFT JOIN moves USING (segment, state)
    WHERE months_ahead < 24
    GROUP BY 1, 2, 3
)
SELECT segment, months_ahead, state, coalesce(people, 0) AS expected_subscribers
FROM (
    SELECT *, unnest(['clicked', 'opened', 'ignored', 'unmailed', 'churned']) AS state
    FROM (SELECT segment, unnest(range(25))::INT AS months_ahead FROM states GROUP BY segment)
)
LEFT JOIN projected USING (segment, months_ahead, state)
