-- Six-month total and completeness of every launched item.
status AS (
    SELECT l.item_id, coalesce(sum(m.units_actual_month), 0) AS total,
           last_day(CAST(date_trunc('month', l.launch_week_start) + INTERVAL 5 MONTH AS DATE))
               <= (SELECT data_end FROM dend) AS complete
    FROM launch l LEFT JOIN monthly m USING (item_id)
    GROUP BY l.item_id, l.launch_week_start
),
contributing AS (SELECT item_id, total FROM status WHERE complete AND total > 0)
