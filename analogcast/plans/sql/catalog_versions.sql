-- Versions of every product with their periods: its catalog row, then its inserts and updates.
WITH delivered AS (
    SELECT * FROM catalog_feed
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY received_at) = 1
), events AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
    SELECT product_id, changed_at AS valid_from, change_type, style_code, brand, title, category, subcategory, gender,
           season, fit, color, material, price_tier, msrp, description
    FROM events
    UNION ALL
    SELECT product_id, updated_at, 'catalog', style_code, brand, title, category, subcategory, gender,
           season, fit, color, material, price_tier, msrp, description
    FROM product_catalog c
    WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.product_id = c.product_id AND e.changed_at <= c.updated_at)
)
SELECT v.product_id, v.valid_from,
       (SELECT min(n.valid_from) FROM versions n WHERE n.product_id = v.product_id AND n.valid_from > v.valid_from) AS valid_to,
       v.* EXCLUDE (product_id, valid_from, change_type)
FROM versions v
WHERE v.change_type <> 'delete'
