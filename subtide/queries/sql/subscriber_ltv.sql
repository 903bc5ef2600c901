SELECT subscriber_id, sum(revenue)::DOUBLE AS lifetime_revenue FROM exact_payments GROUP BY ALL
