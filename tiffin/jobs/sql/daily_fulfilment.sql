WITH days AS (
    SELECT request_id, r.user_id, for_date, user_name, target_kcal,
           if(target_kcal IS NULL, NULL, coalesce(d.scheduled_kcal, 0)) AS scheduled_kcal
    FROM (SELECT DISTINCT * FROM requests WHERE kind = 'fulfilment') r
    LEFT JOIN targets t ON t.user_id = r.user_id
    LEFT JOIN users u ON u.user_id = t.user_id
    LEFT JOIN $daily_calories d ON d.user_id = r.user_id AND delivery_date = for_date
)
SELECT *, target_kcal - scheduled_kcal AS gap_kcal,
       CASE WHEN scheduled_kcal = 0 THEN 'NO_INTAKE' WHEN gap_kcal > 150 THEN 'DEFICIT'
            WHEN gap_kcal >= -150 THEN 'ON_TARGET' WHEN gap_kcal < -150 THEN 'SURPLUS' END AS status,
       CASE status WHEN 'NO_INTAKE' THEN 'no meals scheduled for ' || for_date
                   WHEN 'DEFICIT' THEN gap_kcal || ' kcal below target' WHEN 'ON_TARGET' THEN 'on target'
                   WHEN 'SURPLUS' THEN abs(gap_kcal) || ' kcal above target' END AS analysis,
       if(target_kcal IS NULL, 'NO_TARGET', NULL) AS reject_code
FROM days
