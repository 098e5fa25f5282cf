WITH
{clean_lines},
grid AS (
    SELECT l.item_id, CAST(l.launch_week_start + CAST(7 * r.o AS INTEGER) AS DATE) AS week_start,
           CAST(r.o AS INTEGER) AS week_offset
    FROM launch l CROSS JOIN range(0, 26) r(o)
)
SELECT g.item_id, g.week_start, g.week_offset,
       CAST(coalesce(w.units, 0) AS BIGINT) AS units, CAST(coalesce(w.lines, 0) AS BIGINT) AS lines,
       coalesce(w.promo, false) AS promo_week,
       coalesce(s.on_hand_units = 0, false) AS oos_week
FROM grid g
LEFT JOIN weeks w ON w.item_id = g.item_id AND w.week_start = g.week_start
LEFT JOIN latest_stock s ON s.item_id = g.item_id AND s.week_start = g.week_start
WHERE g.week_start <= (SELECT data_end FROM dend)
