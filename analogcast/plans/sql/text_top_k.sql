WITH q AS (
    SELECT new_product_id AS query_id,
           list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS qa
    FROM new_products
),
c AS (
    SELECT product_id AS cand_id,
           list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS ca
    FROM product_catalog WHERE description IS NOT NULL
),
scored AS (
    SELECT q.query_id, c.cand_id,
           len(list_intersect(q.qa, c.ca)) / sqrt(CAST(len(q.qa) AS DOUBLE) * len(c.ca)) AS score
    FROM q CROSS JOIN c
    WHERE len(q.qa) > 0 AND len(c.ca) > 0
)
SELECT query_id AS query_product_id, cand_id AS matched_product_id, CAST(rk AS INTEGER) AS rank, score
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, cand_id) AS rk FROM scored)
WHERE rk <= 3
