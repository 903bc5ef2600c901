WITH versions AS (
    SELECT *, coalesce(if(status = 'active', monthly_amount * 30 / coalesce(period, 365), 0), 0) AS billing
    FROM subscriber_history
    LEFT JOIN plan_terms USING (plan_type)
)
SELECT
    old.status AS from_status, old.plan_type AS from_plan, new.status AS to_status, new.plan_type AS to_plan,
    count(*) AS moves, fsum(new.billing - old.billing) AS mrr_change
FROM versions old
JOIN versions new ON new.subscriber_id = old.subscriber_id AND new.version = old.version + 1
GROUP BY ALL
