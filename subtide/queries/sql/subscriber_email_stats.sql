SELECT subscriber_id, emails_received, round(COLUMNS('_(rate|score)$')::DECIMAL(38, 13), 4)::DOUBLE
FROM (
    SELECT
        subscriber_id, count(*) AS emails_received,
        count(*) FILTER (opened) / nullif(count(opened), 0) AS open_rate,
        count(*) FILTER (clicked) / nullif(count(clicked), 0) AS click_rate,
        sum(engagement_score) / count(*) AS avg_engagement_score
    FROM silver_email_events
    GROUP BY ALL
)
