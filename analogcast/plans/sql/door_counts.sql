WITH
{clean_lines},
scoped AS (
    SELECT c.item_id, c.store_id
    FROM clean c JOIN launch l USING (item_id)
    WHERE c.units > 0
      AND CAST(date_trunc('week', c.sold_at) AS DATE) >= l.launch_week_start
      AND (year(date_trunc('week', c.sold_at)) * 12 + month(date_trunc('week', c.sold_at)))
          - (year(l.launch_week_start) * 12 + month(l.launch_week_start)) < 6
)
SELECT l.item_id,
       CAST(count(DISTINCT s.store_id) AS BIGINT) AS door_count,
       CAST(count(s.store_id) FILTER (WHERE s.store_id = 1) AS BIGINT) AS online_lines,
       CAST(count(s.store_id) AS BIGINT) AS all_lines
FROM launch l LEFT JOIN scoped s USING (item_id)
GROUP BY l.item_id
