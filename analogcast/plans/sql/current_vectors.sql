SELECT product_id, model_version, embedded_at, vector
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY embedded_at DESC, model_version DESC) AS rn
      FROM description_vectors
      WHERE vector IS NOT NULL AND len(vector) = 32)
WHERE rn = 1
