WITH
{clean_lines}
SELECT item_id, title, month_start, month_offset, units_actual_month, promo_weeks, oos_weeks
FROM monthly
