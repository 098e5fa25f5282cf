SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY plan_version DESC, planned_at DESC) AS rn
      FROM launch_plans)
WHERE rn = 1
