SELECT status, count(*) AS subscribers, (row_number() OVER (ORDER BY count(*) DESC, status))::INT AS position
FROM subscribers_raw
WHERE status IS NOT NULL
GROUP BY status
