WITH
{clean_lines},
{analog_status},
items AS (
    SELECT c.item_id, c.total, lower(trim(p.subcategory)) AS subcategory
    FROM contributing c JOIN product_catalog p ON p.product_id = c.item_id
    WHERE p.subcategory IS NOT NULL
)
SELECT i.subcategory, m.month_offset AS normalized_month, avg(m.units_actual_month / i.total) AS share,
       CAST(count(DISTINCT i.item_id) AS BIGINT) AS n_items
FROM items i JOIN monthly m USING (item_id)
GROUP BY 1, 2
