WITH
{clean_lines},
by_month AS (
    SELECT item_id, CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
           CAST(sum(units) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines
    FROM clean GROUP BY 1, 2
)
SELECT item_id, month_start,
       CAST((year(month_start) * 12 + month(month_start))
            - min(year(month_start) * 12 + month(month_start)) OVER (PARTITION BY item_id) AS INTEGER) AS month_offset,
       units, lines
FROM by_month
