WITH
{clean_lines},
{blend_ratios},
{analog_status}
SELECT r.query_product_id,
       CASE WHEN sum(coalesce(r.blend_ratio, 0)) <> 0
            THEN sum(coalesce(r.blend_ratio, 0) * c.total) / sum(coalesce(r.blend_ratio, 0)) END AS scale_units_6m,
       CAST(count(*) AS BIGINT) AS n_analogs
FROM ratios r JOIN contributing c ON c.item_id = r.matched_product_id
GROUP BY r.query_product_id
