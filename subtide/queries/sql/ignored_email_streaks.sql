WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY subscriber_id ORDER BY sent_date, event_id) AS place,
        place - row_number() OVER (PARTITION BY subscriber_id, ignored ORDER BY sent_date, event_id) AS island
    FROM (
        SELECT DISTINCT subscriber_id, sent_date, event_id, engagement_score = 0 AS ignored
        FROM silver_email_events
        WHERE subscriber_id IS NOT NULL AND sent_date IS NOT NULL
    )
), runs AS (
    SELECT subscriber_id, ignored, count(*) AS size, min(sent_date) AS first_day, min(place) AS place
    FROM numbered
    GROUP BY subscriber_id, ignored, island
)
SELECT
    subscriber_id, sum(size)::BIGINT AS emails, count(*) FILTER (ignored) AS streaks,
    max(if(ignored, size, 0)) AS longest_streak,
    first(first_day ORDER BY size DESC, place) FILTER (ignored) AS longest_streak_start,
    first(if(ignored, size, 0) ORDER BY place DESC) AS current_streak
FROM runs
GROUP BY subscriber_id
