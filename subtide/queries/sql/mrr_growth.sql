WITH dated AS (
    SELECT partner_id, month, mrr::DECIMAL(27, 9) AS mrr FROM gold_mrr_monthly WHERE month IS NOT NULL
), spine AS (
    SELECT
        partner_id,
        unnest(generate_series(min(month), (SELECT max(month) FROM dated), INTERVAL 1 MONTH))::DATE AS month
    FROM dated
    GROUP BY partner_id
), filled AS (
    SELECT s.*, coalesce(mrr, 0) AS own, coalesce(sum(mrr) OVER (PARTITION BY s.month), 0) AS total
    FROM spine s
    LEFT JOIN dated d ON d.month = s.month AND d.partner_id IS NOT DISTINCT FROM s.partner_id
)
SELECT
    partner_id, month, own::DOUBLE AS mrr,
    100 * (own - lag(own) OVER w)::DOUBLE / nullif(lag(own) OVER w, 0) AS mom_growth_pct,
    100 * (own - lag(own, 12) OVER w)::DOUBLE / nullif(lag(own, 12) OVER w, 0) AS yoy_growth_pct,
    100 * own::DOUBLE / nullif(total, 0) AS share_pct,
    coalesce(own <= lag(own) OVER w AND total - own > lag(total - own) OVER w, false) AS is_stalling
FROM filled
WINDOW w AS (PARTITION BY partner_id ORDER BY month)
