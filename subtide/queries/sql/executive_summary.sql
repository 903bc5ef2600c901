SELECT
    total_revenue.total_revenue, latest.month AS latest_month, latest.mrr AS latest_month_mrr, global_churn.*,
    best.acquisition_channel AS best_channel, best.avg_ltv AS best_channel_avg_ltv,
    best.subscribers AS best_channel_subscribers, engagement_churn_gap.*,
    p1.partner_name AS partner_1_name, p1.total_mrr AS partner_1_mrr,
    p2.partner_name AS partner_2_name, p2.total_mrr AS partner_2_mrr,
    p3.partner_name AS partner_3_name, p3.total_mrr AS partner_3_mrr,
    '2025-03-01T00:00:00+00:00' AS run_at
FROM total_revenue
POSITIONAL JOIN global_churn
POSITIONAL JOIN engagement_churn_gap
POSITIONAL JOIN latest_month_mrr latest
POSITIONAL JOIN best_channel best
POSITIONAL JOIN (FROM top_partners WHERE position = 1) p1
POSITIONAL JOIN (FROM top_partners WHERE position = 2) p2
POSITIONAL JOIN (FROM top_partners WHERE position = 3) p3
