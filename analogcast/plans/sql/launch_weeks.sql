WITH
{clean_lines},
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
                     + CAST((launch_iso_week - 1) * 7 AS INTEGER) END AS planned_week_start
    FROM plan
)
SELECT l.item_id, l.launch_week_start,
       CAST(isoyear(l.launch_week_start) AS INTEGER) AS launch_iso_year,
       CAST(weekofyear(l.launch_week_start) AS INTEGER) AS launch_iso_week,
       CAST(date_trunc('month', l.launch_week_start) AS DATE) AS launch_month_start,
       p.planned_week_start,
       CAST((l.launch_week_start - p.planned_week_start) / 7 AS INTEGER) AS weeks_late
FROM launch l LEFT JOIN planned p ON p.product_id = l.item_id
