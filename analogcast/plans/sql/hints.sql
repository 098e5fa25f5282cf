WITH parts AS (
    SELECT new_product_id, unnest(string_split(analog_constraint_hints, ';')) AS raw,
           generate_subscripts(string_split(analog_constraint_hints, ';'), 1) AS seq
    FROM new_products WHERE analog_constraint_hints IS NOT NULL
),
numbered AS (
    SELECT new_product_id, trim(raw) AS part, seq FROM parts
),
kept AS (
    SELECT new_product_id, part,
           row_number() OVER (PARTITION BY new_product_id ORDER BY seq) AS position
    FROM numbered
    WHERE part <> '' AND regexp_matches(part, '[=~]')
)
SELECT new_product_id, CAST(position AS INTEGER) AS position,
       lower(trim(regexp_extract(part, '^([^=~]*)([=~])(.*)$', 1))) AS attr,
       regexp_extract(part, '^([^=~]*)([=~])(.*)$', 2) AS op,
       trim(regexp_extract(part, '^([^=~]*)([=~])(.*)$', 3)) AS value
FROM kept
