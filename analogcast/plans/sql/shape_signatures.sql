WITH
{clean_lines},
{blend_ratios},
totals AS (
    SELECT l.item_id, sum(m.units_actual_month) AS total,
           last_day(CAST(date_trunc('month', l.launch_week_start) + INTERVAL 5 MONTH AS DATE))
               <= (SELECT data_end FROM dend) AS complete
    FROM launch l JOIN monthly m USING (item_id)
    GROUP BY l.item_id, l.launch_week_start
),
curves AS (
    SELECT m.item_id, m.month_offset AS normalized_month, m.units_actual_month / t.total AS share
    FROM monthly m JOIN totals t USING (item_id)
    WHERE t.complete AND t.total > 0
),
blended AS (
    SELECT r.query_product_id, c.normalized_month,
           coalesce(sum(c.share * r.blend_ratio / 100), 0) AS blended_pct_of_6m,
           count(DISTINCT c.item_id) AS n_month
    FROM ratios r JOIN curves c ON c.item_id = r.matched_product_id
    GROUP BY 1, 2
),
n AS (
    SELECT r.query_product_id, count(DISTINCT c.item_id) AS n_analogs
    FROM ratios r JOIN curves c ON c.item_id = r.matched_product_id
    GROUP BY 1
)
SELECT b.query_product_id, CAST(b.normalized_month AS INTEGER) AS normalized_month, b.blended_pct_of_6m,
       CASE WHEN sum(b.blended_pct_of_6m) OVER (PARTITION BY b.query_product_id) <> 0
            THEN b.blended_pct_of_6m / sum(b.blended_pct_of_6m) OVER (PARTITION BY b.query_product_id) END
           AS blended_pct_of_6m_normalized,
       CAST(n.n_analogs AS BIGINT) AS n_analogs
FROM blended b JOIN n USING (query_product_id)
