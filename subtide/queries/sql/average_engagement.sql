SELECT round(favg(engagement_score)::DECIMAL(38, 13), 3)::DOUBLE AS avg_engagement_score
FROM silver_email_events
