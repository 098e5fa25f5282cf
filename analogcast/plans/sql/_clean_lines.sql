-- Clean sale lines: the earliest copy of each line, with a known item, store and units.
dedup AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (
              PARTITION BY txn_line_id
              ORDER BY received_at,
                       (store_id IS NULL)::INT + (item_id IS NULL)::INT + (sold_at IS NULL)::INT
                       + (units IS NULL)::INT + (unit_price IS NULL)::INT + (promo_code IS NULL)::INT,
                       store_id NULLS FIRST, item_id NULLS FIRST, sold_at NULLS FIRST, units NULLS FIRST,
                       unit_price NULLS FIRST, promo_code NULLS FIRST) AS rn
          FROM pos_transactions)
    WHERE rn = 1
),
clean AS (
    SELECT d.*, CAST(d.sold_at AS DATE) AS sale_date
    FROM dedup d
    WHERE d.units IS NOT NULL
      AND d.item_id IN (SELECT product_id FROM product_catalog)
      AND d.store_id IN (SELECT store_id FROM stores)
),
weeks AS (
    SELECT item_id, CAST(date_trunc('week', sold_at) AS DATE) AS week_start,
           CAST(sum(units) AS BIGINT) AS units, count(*) AS lines,
           bool_or(promo_code IS NOT NULL) AS promo, bool_or(units > 0) AS positive
    FROM clean
    GROUP BY 1, 2
),
launch AS (
    SELECT item_id, min(week_start) AS launch_week_start FROM weeks WHERE positive GROUP BY item_id
),
dend AS (SELECT max(sale_date) AS data_end FROM clean),
months AS (
    SELECT l.item_id, l.launch_week_start, r.t AS month_offset,
           CAST(date_trunc('month', l.launch_week_start) + to_months(CAST(r.t AS INTEGER)) AS DATE) AS month_start
    FROM launch l CROSS JOIN range(0, 6) r(t)
),
latest_stock AS (
    SELECT item_id, week_start, on_hand_units
    FROM (SELECT item_id, week_start, on_hand_units,
                 row_number() OVER (PARTITION BY item_id, week_start ORDER BY snapshot_at DESC) AS rn
          FROM weekly_stock WHERE isodow(week_start) = 1)
    WHERE rn = 1
),
monthly AS (
    SELECT m.item_id, c.title, m.month_start, CAST(m.month_offset AS INTEGER) AS month_offset,
           CAST(coalesce((SELECT sum(w.units) FROM weeks w
                          WHERE w.item_id = m.item_id AND w.week_start >= m.launch_week_start
                            AND date_trunc('month', w.week_start) = m.month_start), 0) AS BIGINT) AS units_actual_month,
           CAST((SELECT count(*) FROM weeks w
                 WHERE w.item_id = m.item_id AND w.week_start >= m.launch_week_start AND w.promo
                   AND date_trunc('month', w.week_start) = m.month_start) AS BIGINT) AS promo_weeks,
           CAST((SELECT count(*) FROM latest_stock s
                 WHERE s.item_id = m.item_id AND s.week_start >= m.launch_week_start
                   AND s.week_start <= (SELECT data_end FROM dend) AND s.on_hand_units = 0
                   AND date_trunc('month', s.week_start) = m.month_start) AS BIGINT) AS oos_weeks
    FROM months m LEFT JOIN product_catalog c ON c.product_id = m.item_id
    WHERE m.month_start <= (SELECT data_end FROM dend)
)
