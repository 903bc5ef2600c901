SELECT subscriber_id, plan_type, monthly_hazard, cumulative_churn FROM subscriber_hazards
