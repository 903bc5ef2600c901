SELECT
    segment, measure, count(figure) AS subscribers,
    avg(figure) FILTER (outcome = 1) AS mean_churned, avg(figure) FILTER (outcome = 0) AS mean_retained,
    CASE WHEN count(DISTINCT figure) > 1 AND mean_churned + mean_retained IS NOT NULL
        THEN corr(figure, outcome) END AS correlation
FROM (
    SELECT
        segment, if(status = 'churned', 1, 0) AS outcome,
        unnest(['open_rate', 'click_rate', 'avg_engagement_score', 'emails_received']) AS measure,
        unnest([open_rate, click_rate, avg_engagement_score, emails_received]) AS figure
    FROM emailed_subscribers
)
GROUP BY segment, measure
