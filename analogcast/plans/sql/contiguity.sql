WITH
{clean_lines},
plan AS (
    SELECT product_id, launch_iso_week
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY plan_version DESC, planned_at DESC) AS rn
          FROM launch_plans)
    WHERE rn = 1 AND launch_iso_week IS NOT NULL
),
aligned AS (
    SELECT m.item_id, month(m.month_start) AS lm,
           month(DATE '2024-01-01' + CAST(7 * (p.launch_iso_week - 1) AS INTEGER)) AS mlm
    FROM monthly m JOIN plan p ON p.product_id = m.item_id
),
offsets AS (
    SELECT item_id, CASE WHEN mlm - lm > 6 THEN lm + 12 - mlm ELSE lm - mlm END AS o FROM aligned
)
SELECT item_id, CAST(count(DISTINCT o) AS BIGINT) AS n_offsets, CAST(min(o) AS INTEGER) AS min_offset,
       CAST(max(o) AS INTEGER) AS max_offset, min(o) = 0 AND max(o) = count(DISTINCT o) - 1 AS contiguous
FROM offsets GROUP BY item_id
