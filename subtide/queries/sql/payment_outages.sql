WITH charges AS (
    SELECT
        partner_id, transaction_date AS day, amount, is_failed IS TRUE AS failed,
        avg((is_failed IS TRUE)::INT) OVER (PARTITION BY partner_id) AS usual_rate
    FROM unique_payments
    WHERE is_retry IS NOT TRUE AND transaction_date IS NOT NULL
), unusual_weeks AS (
    SELECT DISTINCT partner_id, day AS week_end
    FROM (
        SELECT *, sum(failed::INT) OVER week AS failures, usual_rate * count(*) OVER week AS expected
        FROM charges
        WINDOW week AS (PARTITION BY partner_id ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
    )
    WHERE failures >= 5 AND failures > expected + 4 * sqrt(expected)
), spans AS (
    SELECT partner_id, min(week_end) - 6 AS span_start, max(week_end) AS span_end
    FROM (
        SELECT *, sum(if(gap < 7, 0, 1)) OVER (PARTITION BY partner_id ORDER BY week_end) AS outage
        FROM (
            SELECT *, week_end - lag(week_end) OVER (PARTITION BY partner_id ORDER BY week_end) AS gap
            FROM unusual_weeks
        )
    )
    GROUP BY partner_id, outage
)
SELECT
    s.partner_id, min(day) FILTER (failed) AS first_day, max(day) FILTER (failed) AS last_day,
    count(*) FILTER (failed) AS failures, fsum(usual_rate) AS expected_failures,
    coalesce(sum(amount) FILTER (failed), 0)::DOUBLE AS failed_amount
FROM spans s
JOIN charges c ON c.partner_id IS NOT DISTINCT FROM s.partner_id AND day BETWEEN span_start AND span_end
GROUP BY s.partner_id, span_start
