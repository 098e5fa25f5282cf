WITH
{clean_lines},
cal AS (
    SELECT CAST(year_start + CAST(w * 7 AS INTEGER) AS DATE) AS week_start, fiscal_year,
           CASE WHEN w >= 52 THEN 12 ELSE 3 * (w // 13) + least((w % 13) // 4, 2) + 1 END AS fiscal_period
    FROM fiscal_years CROSS JOIN LATERAL (SELECT unnest(range(0, week_count)) AS w)
),
cal2 AS (SELECT *, fiscal_year * 12 + fiscal_period - 1 AS period_seq FROM cal),
periods AS (
    SELECT period_seq, min(fiscal_year) AS fiscal_year, min(fiscal_period) AS fiscal_period,
           min(week_start) AS first_monday
    FROM cal2 GROUP BY period_seq
),
base AS (
    SELECT l.item_id, l.launch_week_start, c.period_seq AS launch_seq
    FROM launch l JOIN cal2 c ON c.week_start = l.launch_week_start
),
grid AS (
    SELECT b.item_id, b.launch_week_start, CAST(r.o AS INTEGER) AS period_offset, p.fiscal_year, p.fiscal_period,
           CASE WHEN r.o = 0 THEN b.launch_week_start ELSE p.first_monday END AS period_start
    FROM base b CROSS JOIN range(0, 6) r(o)
    JOIN periods p ON p.period_seq = b.launch_seq + r.o
),
sales AS (
    SELECT w.item_id, c.period_seq - b.launch_seq AS period_offset,
           sum(w.units) AS units, count(*) FILTER (WHERE w.promo) AS promo_weeks
    FROM weeks w JOIN base b USING (item_id) JOIN cal2 c ON c.week_start = w.week_start
    WHERE w.week_start >= b.launch_week_start
    GROUP BY 1, 2
),
oos AS (
    SELECT s.item_id, c.period_seq - b.launch_seq AS period_offset, count(*) AS oos_weeks
    FROM latest_stock s JOIN base b USING (item_id) JOIN cal2 c ON c.week_start = s.week_start
    WHERE s.week_start >= b.launch_week_start AND s.on_hand_units = 0
      AND s.week_start <= (SELECT data_end FROM dend)
    GROUP BY 1, 2
)
SELECT g.item_id, p.title, CAST(g.fiscal_year AS INTEGER) AS fiscal_year,
       CAST(g.fiscal_period AS INTEGER) AS fiscal_period, g.period_offset, g.period_start,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_actual_period,
       CAST(coalesce(s.promo_weeks, 0) AS BIGINT) AS promo_weeks,
       CAST(coalesce(o.oos_weeks, 0) AS BIGINT) AS oos_weeks
FROM grid g
LEFT JOIN sales s ON s.item_id = g.item_id AND s.period_offset = g.period_offset
LEFT JOIN oos o ON o.item_id = g.item_id AND o.period_offset = g.period_offset
LEFT JOIN product_catalog p ON p.product_id = g.item_id
WHERE g.period_start <= (SELECT data_end FROM dend)
