SELECT subscriber_id, status, segment, plan_type, open_rate, click_rate, avg_engagement_score, emails_received
FROM emailed_subscribers
