-- Exact top-3 analogs per new product by vector cosine, rescored by token cosine, weighted.
cur AS (
    SELECT product_id, CAST(vector AS DOUBLE[]) AS vector
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY embedded_at DESC, model_version DESC) AS rn
          FROM description_vectors WHERE vector IS NOT NULL AND len(vector) = 32)
    WHERE rn = 1
),
q AS (
    SELECT n.new_product_id AS query_id, v.vector AS qvec, n.description AS qdesc
    FROM new_products n JOIN cur v ON v.product_id = n.new_product_id
),
c AS (
    SELECT p.product_id AS cand_id, v.vector AS cvec, p.title, p.description
    FROM product_catalog p JOIN cur v USING (product_id)
    WHERE p.description IS NOT NULL
),
scored AS (
    SELECT q.query_id, c.cand_id, q.qdesc, c.title, c.description,
           list_dot_product(q.qvec, c.cvec)
             / (sqrt(list_dot_product(q.qvec, q.qvec)) * sqrt(list_dot_product(c.cvec, c.cvec))) AS match_score
    FROM q CROSS JOIN c
),
top3 AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(match_score, 9) DESC NULLS LAST, cand_id) AS rk
        FROM scored)
    WHERE rk <= 3
),
tok AS (
    SELECT *, list_distinct(regexp_extract_all(lower(qdesc), '[\p{L}\p{Nd}]+')) AS qa,
              list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS ca
    FROM top3
),
ai AS (
    SELECT *, CASE WHEN len(qa) > 0 AND len(ca) > 0
                   THEN len(list_intersect(qa, ca)) / sqrt(CAST(len(qa) AS DOUBLE) * len(ca)) END AS ai_similarity
    FROM tok
),
ratios AS (
    SELECT query_id AS query_product_id, cand_id AS matched_product_id, CAST(rk AS INTEGER) AS rank, title,
           description, match_score, ai_similarity, qdesc AS query_description,
           CASE WHEN sum(greatest(coalesce(ai_similarity, 0), 0)) OVER (PARTITION BY query_id) <> 0
                THEN 100 * greatest(coalesce(ai_similarity, 0), 0)
                     / sum(greatest(coalesce(ai_similarity, 0), 0)) OVER (PARTITION BY query_id) END AS blend_ratio
    FROM ai
)
