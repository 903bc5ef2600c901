-- Subscriber rows of the full export (update_id is null) and of the nightly updates, cleaned.
SELECT
    r.subscriber_id, r.partner_id, r.partner_name, r.acquisition_channel,
    acquired.day AS acquisition_date, converted.day AS conversion_date, churned.day AS churn_date,
    r.plan_type, price.number AS monthly_amount, r.status, r.churn_reason, r.country,
    CASE WHEN price.number >= 30 THEN 'premium' WHEN price.number >= 15 THEN 'standard' ELSE 'basic' END
        AS segment,
    coalesce(length(r.conversion_date), 0) > 0 AS is_converted,
    r.update_id, r.exported_at, r AS raw
FROM (FROM subscribers_raw UNION ALL BY NAME FROM subscriber_updates) r
LEFT JOIN readable_dates acquired ON acquired.text = r.acquisition_date
LEFT JOIN readable_dates converted ON converted.text = r.conversion_date
LEFT JOIN readable_dates churned ON churned.text = r.churn_date
LEFT JOIN readable_numbers price ON price.text = r.monthly_amount
