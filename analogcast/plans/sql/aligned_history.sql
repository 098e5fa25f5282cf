WITH
{clean_lines},
{blend_ratios},
tot AS (SELECT item_id, sum(units_actual_month) AS target FROM monthly GROUP BY item_id)
SELECT r.query_product_id, m.item_id, m.month_start, m.month_offset AS normalized_month,
       m.units_actual_month, CAST(t.target AS BIGINT) AS units_actual_6m_target, r.blend_ratio,
       CASE WHEN t.target <> 0 THEN m.units_actual_month / t.target END AS percent_of_6m_target,
       CASE WHEN t.target <> 0 THEN m.units_actual_month / t.target END * r.blend_ratio / 100 AS weighted_pct
FROM ratios r JOIN monthly m ON m.item_id = r.matched_product_id JOIN tot t ON t.item_id = m.item_id
