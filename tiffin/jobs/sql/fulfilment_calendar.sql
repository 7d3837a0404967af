SELECT user_id, delivery_date, target_kcal, scheduled_kcal, target_kcal - scheduled_kcal AS gap_kcal,
       CASE WHEN scheduled_kcal = 0 THEN 'NO_INTAKE' WHEN gap_kcal > 150 THEN 'DEFICIT'
            WHEN gap_kcal >= -150 THEN 'ON_TARGET' ELSE 'SURPLUS' END AS status,
       (sum(scheduled_kcal)
           OVER (PARTITION BY user_id ORDER BY delivery_date RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS week_kcal
FROM $daily_calories JOIN targets USING (user_id)
