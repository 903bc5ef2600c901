-- Days per billing period, list price and monthly churn hazard of the standard plans.
SELECT plan_type, period, price::DOUBLE AS price, hazard::DOUBLE AS hazard
FROM (VALUES
    ('monthly', 30, 9.90, 0.08),
    ('quarterly', 90, 24.90, 0.04),
    ('annual', 365, 79.90, 0.015)
) AS terms(plan_type, period, price, hazard)
