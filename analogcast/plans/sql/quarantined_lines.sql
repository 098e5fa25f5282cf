WITH dedup AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (
              PARTITION BY txn_line_id
              ORDER BY received_at,
                       (store_id IS NULL)::INT + (item_id IS NULL)::INT + (sold_at IS NULL)::INT
                       + (units IS NULL)::INT + (unit_price IS NULL)::INT + (promo_code IS NULL)::INT,
                       store_id NULLS FIRST, item_id NULLS FIRST, sold_at NULLS FIRST, units NULLS FIRST,
                       unit_price NULLS FIRST, promo_code NULLS FIRST) AS rn
          FROM pos_transactions)
    WHERE rn = 1
)
SELECT txn_line_id, item_id, store_id, sold_at, received_at,
       CASE WHEN units IS NULL THEN 'null_units'
            WHEN item_id NOT IN (SELECT product_id FROM product_catalog) THEN 'unknown_item'
            ELSE 'unknown_store' END AS reason
FROM dedup
WHERE units IS NULL
   OR item_id NOT IN (SELECT product_id FROM product_catalog)
   OR store_id NOT IN (SELECT store_id FROM stores)
