WITH entries AS (
    SELECT subscriber_id, day, arg_min(arm, assignment_id) AS arm
    FROM reengagement_trial
    JOIN readable_dates ON text = assigned_date
    WHERE arm IN ('email', 'control') AND day <= DATE '2024-12-01'
    GROUP BY ALL
), outcomes AS (
    SELECT
        e.subscriber_id, day, segment, arm, (churn_date <= day + 90) IS TRUE AS churned,
        coalesce(sum(revenue), 0) AS revenue
    FROM entries e
    JOIN subscriber_dimension d USING (subscriber_id)
    LEFT JOIN unique_payments p ON p.subscriber_id = e.subscriber_id AND transaction_date - day BETWEEN 1 AND 90
    WHERE conversion_date <= day AND (churn_date IS NULL OR churn_date > day)
    GROUP BY ALL
), arms AS (
    SELECT
        day, segment, arm, count(*) AS people, avg(churned::INT) AS churn,
        sum(revenue)::DOUBLE / count(*) AS revenue
    FROM outcomes
    GROUP BY ALL
)
SELECT
    day AS assigned_date, segment, coalesce(e.people, 0) AS emailed, coalesce(c.people, 0) AS withheld,
    c.churn - e.churn AS churn_prevented,
    sqrt(e.churn * (1 - e.churn) / e.people + c.churn * (1 - c.churn) / c.people) AS standard_error,
    e.revenue - c.revenue AS revenue_gain
FROM (FROM arms WHERE arm = 'email') e
FULL JOIN (FROM arms WHERE arm = 'control') c USING (day, segment)
