SELECT
    partner_id, email_type, count(*) AS emails_sent, count(DISTINCT subscriber_id) AS recipients,
    avg(opened::INT) AS open_rate, avg(clicked::INT) AS click_rate, avg(unsubscribed::INT) AS unsubscribe_rate,
    avg(if(clicked, 1, 0)) FILTER (opened) AS click_to_open_rate
FROM silver_email_events
GROUP BY ALL
