WITH limits AS (
    SELECT subscriber_id, 1 AS precedence, 'after_unsubscribe' AS violation, min(sent_date) AS limit_date
    FROM silver_email_events
    WHERE unsubscribed
    GROUP BY subscriber_id
    UNION ALL SELECT subscriber_id, 2, 'before_acquisition', acquisition_date FROM subscriber_dimension
    UNION ALL SELECT subscriber_id, 3, 'after_churn', churn_date FROM subscriber_dimension
)
SELECT event_id, subscriber_id, partner_id, sent_date, violation, limit_date
FROM silver_email_events
JOIN limits USING (subscriber_id)
WHERE if(violation = 'before_acquisition', sent_date < limit_date, sent_date > limit_date)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY precedence) = 1
