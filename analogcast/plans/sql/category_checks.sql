WITH
{blend_ratios},
pairs AS (
    SELECT r.query_product_id,
           coalesce(lower(trim(n.category)) = lower(trim(p.category))
                    AND lower(trim(n.subcategory)) = lower(trim(p.subcategory)), false) AS same
    FROM ratios r
    LEFT JOIN new_products n ON n.new_product_id = r.query_product_id
    LEFT JOIN product_catalog p ON p.product_id = r.matched_product_id
)
SELECT query_product_id, CAST(count(*) AS BIGINT) AS n_analogs,
       CAST(count(*) FILTER (WHERE same) AS BIGINT) AS n_same,
       count(*) FILTER (WHERE same) >= 1 AS passed_any,
       count(*) FILTER (WHERE same) = count(*) AS passed_all
FROM pairs GROUP BY query_product_id
