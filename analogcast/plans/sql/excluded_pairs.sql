WITH
{clean_lines},
{blend_ratios},
{analog_status}
SELECT r.query_product_id, r.matched_product_id,
       CASE WHEN s.item_id IS NULL THEN 'no_launch'
            WHEN NOT s.complete THEN 'incomplete'
            ELSE 'zero_total' END AS reason,
       r.blend_ratio
FROM ratios r LEFT JOIN status s ON s.item_id = r.matched_product_id
WHERE s.item_id IS NULL OR NOT s.complete OR s.total <= 0
