WITH
{clean_lines},
n AS (
    SELECT DISTINCT week_start, CAST(floor((week_start - DATE '2025-02-03') / 7) AS INTEGER) AS n FROM weeks
),
w AS (
    SELECT week_start, n, CAST(floor(n / 52) AS INTEGER) AS y, n - 52 * CAST(floor(n / 52) AS INTEGER) AS w FROM n
),
p AS (
    SELECT *, 3 * (w // 13) + least((w % 13) // 4, 2) + 1 AS fiscal_period FROM w
)
SELECT week_start, n AS weeks_since_anchor, CAST(2025 + y AS INTEGER) AS fiscal_year,
       CAST(fiscal_period AS INTEGER) AS fiscal_period,
       CAST(DATE '2025-02-03' + CAST(7 * (n - w + list_extract([0, 4, 8, 13, 17, 21, 26, 30, 34, 39, 43, 47], fiscal_period)) AS INTEGER) AS DATE) AS period_start
FROM p
