WITH
{clean_lines},
plan AS (
    SELECT product_id, launch_iso_week
    FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY plan_version DESC, planned_at DESC) AS rn
          FROM launch_plans)
    WHERE rn = 1 AND launch_iso_week IS NOT NULL
),
aligned AS (
    SELECT m.item_id, m.month_start, CAST(month(m.month_start) AS INTEGER) AS launch_month,
           CAST(month(DATE '2024-01-01' + CAST(7 * (p.launch_iso_week - 1) AS INTEGER)) AS INTEGER) AS min_launch_month,
           m.units_actual_month
    FROM monthly m JOIN plan p ON p.product_id = m.item_id
)
SELECT item_id, month_start, launch_month, min_launch_month,
       CAST(CASE WHEN min_launch_month - launch_month > 6 THEN launch_month + 12 - min_launch_month
                 ELSE launch_month - min_launch_month END AS INTEGER) AS normalized_month,
       units_actual_month
FROM aligned
