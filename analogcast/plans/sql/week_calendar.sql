WITH weeks AS (
    SELECT fiscal_year, year_start, w
    FROM fiscal_years CROSS JOIN LATERAL (SELECT unnest(range(0, week_count)) AS w)
),
labelled AS (
    SELECT fiscal_year, year_start, w,
           CASE WHEN w >= 52 THEN 12 ELSE 3 * (w // 13) + least((w % 13) // 4, 2) + 1 END AS fiscal_period
    FROM weeks
)
SELECT CAST(year_start + CAST(w * 7 AS INTEGER) AS DATE) AS week_start,
       CAST(fiscal_year AS INTEGER) AS fiscal_year,
       CAST(w + 1 AS INTEGER) AS fiscal_week,
       CAST(fiscal_period AS INTEGER) AS fiscal_period,
       CAST(year_start + CAST(7 * list_extract([0, 4, 8, 13, 17, 21, 26, 30, 34, 39, 43, 47], fiscal_period) AS INTEGER) AS DATE) AS period_start,
       CAST(date_trunc('month', year_start + CAST(w * 7 AS INTEGER)) AS DATE) AS month_start
FROM labelled
