SELECT
    format('{:,.2f} €', total_revenue) AS total_revenue,
    strftime(latest_month, '%b %Y') AS latest_month,
    format('{:,.2f} €', latest_month_mrr) AS latest_month_mrr,
    format('{:,}', converted_subscribers) AS converted_subscribers,
    format('{:,}', churned_subscribers) AS churned_subscribers,
    if(gap_pts < 0, '-', '+') || abs(gap_pts)::VARCHAR AS gap_pts,
    format('{:,.2f} €', COLUMNS('^partner_._mrr$')),
    left(run_at, 19) || ' UTC' AS run_at
FROM executive_summary
