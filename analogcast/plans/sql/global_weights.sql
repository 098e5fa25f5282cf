WITH
{blend_ratios}
SELECT query_product_id, matched_product_id,
       CASE WHEN sum(greatest(coalesce(ai_similarity, 0), 0)) OVER () <> 0
            THEN greatest(coalesce(ai_similarity, 0), 0) / sum(greatest(coalesce(ai_similarity, 0), 0)) OVER ()
       END AS blend_ratio_global
FROM ratios
