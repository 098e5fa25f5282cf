WITH
{clean_lines}
SELECT l.item_id,
       CAST(count(m.item_id) AS BIGINT) AS months_observed,
       CAST(coalesce(sum(m.units_actual_month), 0) AS BIGINT) AS units_actual_6m,
       last_day(CAST(date_trunc('month', l.launch_week_start) + INTERVAL 5 MONTH AS DATE))
           <= (SELECT data_end FROM dend) AS complete
FROM launch l LEFT JOIN monthly m USING (item_id)
GROUP BY l.item_id, l.launch_week_start
