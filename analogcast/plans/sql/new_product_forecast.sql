WITH
{clean_lines},
{blend_ratios},
{analog_status},
curves AS (
    SELECT m.item_id, m.month_offset AS normalized_month, m.units_actual_month / c.total AS share
    FROM monthly m JOIN contributing c USING (item_id)
),
blended AS (
    SELECT r.query_product_id, c.normalized_month,
           coalesce(sum(c.share * r.blend_ratio / 100), 0) AS b
    FROM ratios r JOIN curves c ON c.item_id = r.matched_product_id
    GROUP BY 1, 2
),
sig AS (
    SELECT query_product_id, normalized_month,
           CASE WHEN sum(b) OVER (PARTITION BY query_product_id) <> 0
                THEN b / sum(b) OVER (PARTITION BY query_product_id) END AS curve
    FROM blended
),
scale AS (
    SELECT r.query_product_id,
           CASE WHEN sum(coalesce(r.blend_ratio, 0)) <> 0
                THEN sum(coalesce(r.blend_ratio, 0) * c.total) / sum(coalesce(r.blend_ratio, 0)) END AS units
    FROM ratios r JOIN contributing c ON c.item_id = r.matched_product_id
    GROUP BY 1
),
plan AS (
    SELECT product_id, launch_iso_year, launch_iso_week
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY plan_version DESC, planned_at DESC) AS rn
          FROM launch_plans)
    WHERE rn = 1
),
planned AS (
    SELECT product_id,
           CASE WHEN launch_iso_week BETWEEN 1 AND 53
                 AND isoyear(CAST(date_trunc('week', make_date(launch_iso_year, 1, 4)) AS DATE)
                             + CAST((launch_iso_week - 1) * 7 AS INTEGER)) = launch_iso_year
                THEN CAST(date_trunc('week', make_date(launch_iso_year, 1, 4)) AS DATE)
                     + CAST((launch_iso_week - 1) * 7 AS INTEGER) END AS launch_week_start
    FROM plan
)
SELECT s.query_product_id AS item_id, 'NEW' AS item_type, n.title,
       CAST(date_trunc('month', p.launch_week_start) + to_months(CAST(s.normalized_month AS INTEGER)) AS DATE) AS month_start,
       CAST(s.normalized_month AS INTEGER) AS month_offset,
       sc.units * s.curve AS monthly_units_p50
FROM sig s
JOIN scale sc USING (query_product_id)
JOIN planned p ON p.product_id = s.query_product_id
LEFT JOIN new_products n ON n.new_product_id = s.query_product_id
WHERE sc.units IS NOT NULL AND s.curve IS NOT NULL AND p.launch_week_start IS NOT NULL
