WITH linked AS (
    SELECT order_id, s.user_id <> o.user_id AS other_user, s.menu_id <> o.menu_id AS other_dish,
           (SELECT count(*) FROM deliveries d WHERE d.schedule_id = s.schedule_id) AS trips
    FROM meal_orders o JOIN schedules s USING (order_id)
)
SELECT order_id, 'NO_SCHEDULE' AS issue, 0::BIGINT AS schedules_affected
FROM meal_orders ANTI JOIN linked USING (order_id)
UNION ALL SELECT order_id, 'SEVERAL_SCHEDULES', count(*) FROM linked GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT order_id, 'USER_MISMATCH', count(*) FROM linked WHERE other_user GROUP BY ALL
UNION ALL SELECT order_id, 'MENU_MISMATCH', count(*) FROM linked WHERE other_dish GROUP BY ALL
UNION ALL SELECT order_id, 'NO_DELIVERY', count(*) FROM linked WHERE trips = 0 GROUP BY ALL
UNION ALL SELECT order_id, 'SEVERAL_DELIVERIES', count(*) FROM linked WHERE trips > 1 GROUP BY ALL
