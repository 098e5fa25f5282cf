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
)
SELECT c.* FROM product_catalog c WHERE c.product_id NOT IN (SELECT product_id FROM latest)
UNION ALL
SELECT product_id, style_code, brand, title, category, subcategory, gender, season, fit, color, material,
       price_tier, msrp, description, changed_at AS updated_at
FROM latest WHERE change_type <> 'delete'
