WITH events AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (
              PARTITION BY change_id
              ORDER BY received_at,
                       (style_code IS NULL)::INT + (brand IS NULL)::INT + (title IS NULL)::INT
                       + (category IS NULL)::INT + (subcategory IS NULL)::INT + (gender IS NULL)::INT
                       + (season IS NULL)::INT + (fit IS NULL)::INT + (color IS NULL)::INT
                       + (material IS NULL)::INT + (price_tier IS NULL)::INT + (msrp IS NULL)::INT
                       + (description IS NULL)::INT,
                       product_id, change_type, changed_at, style_code NULLS FIRST, brand NULLS FIRST,
                       title NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST, gender NULLS FIRST,
                       season NULLS FIRST, fit NULLS FIRST, color NULLS FIRST, material NULLS FIRST,
                       price_tier NULLS FIRST, msrp NULLS FIRST, description NULLS FIRST) AS rn
          FROM catalog_feed)
    WHERE rn = 1
),
latest AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) AS rn
          FROM events)
    WHERE rn = 1
),
new_cat AS (
    SELECT c.* FROM product_catalog c WHERE c.product_id NOT IN (SELECT product_id FROM latest)
    UNION ALL
    SELECT product_id, style_code, brand, title, category, subcategory, gender, season, fit, color, material,
           price_tier, msrp, description, changed_at AS updated_at
    FROM latest WHERE change_type <> 'delete'
),
joined AS (
    SELECT coalesce(o.product_id, n.product_id) AS product_id, o.product_id IS NOT NULL AS in_old,
           n.product_id IS NOT NULL AS in_new,
           list_filter([CASE WHEN o.brand IS DISTINCT FROM n.brand THEN 'brand' END,
                CASE WHEN o.category IS DISTINCT FROM n.category THEN 'category' END,
                CASE WHEN o.color IS DISTINCT FROM n.color THEN 'color' END,
                CASE WHEN o.description IS DISTINCT FROM n.description THEN 'description' END,
                CASE WHEN o.fit IS DISTINCT FROM n.fit THEN 'fit' END,
                CASE WHEN o.gender IS DISTINCT FROM n.gender THEN 'gender' END,
                CASE WHEN o.material IS DISTINCT FROM n.material THEN 'material' END,
                CASE WHEN o.msrp IS DISTINCT FROM n.msrp THEN 'msrp' END,
                CASE WHEN o.price_tier IS DISTINCT FROM n.price_tier THEN 'price_tier' END,
                CASE WHEN o.season IS DISTINCT FROM n.season THEN 'season' END,
                CASE WHEN o.style_code IS DISTINCT FROM n.style_code THEN 'style_code' END,
                CASE WHEN o.subcategory IS DISTINCT FROM n.subcategory THEN 'subcategory' END,
                CASE WHEN o.title IS DISTINCT FROM n.title THEN 'title' END], lambda x: x IS NOT NULL) AS diffs
    FROM product_catalog o FULL OUTER JOIN new_cat n ON o.product_id = n.product_id
)
SELECT product_id,
       CASE WHEN NOT in_old THEN 'inserted' WHEN NOT in_new THEN 'deleted' ELSE 'updated' END AS change,
       CASE WHEN in_old AND in_new THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM joined
WHERE NOT in_old OR NOT in_new OR len(diffs) > 0
