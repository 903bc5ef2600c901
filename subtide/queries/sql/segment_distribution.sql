SELECT segment, count(*) AS subscribers FROM silver_subscribers GROUP BY ALL
