WITH rated AS (
    SELECT *, count(*) OVER (ORDER BY open_rate) AS at_or_below, count(*) OVER () AS total
    FROM emailed_subscribers
    WHERE open_rate IS NOT NULL
), thresholds AS (
    SELECT tier, min(open_rate) AS upper_rate, lag(min(open_rate), 1, -1) OVER (ORDER BY tier) AS lower_rate
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS tier FROM rated)
    WHERE 4 * at_or_below >= tier * total
    GROUP BY tier
)
SELECT
    tier, upper_rate, count(open_rate) AS subscribers, count(*) FILTER (status = 'churned') AS churned_count,
    (SELECT count(*) FROM rated) AS total_subscribers
FROM thresholds
LEFT JOIN rated ON open_rate > lower_rate AND open_rate <= upper_rate
GROUP BY tier, upper_rate
