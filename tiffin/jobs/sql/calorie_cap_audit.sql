SELECT schedule_id, order_id, o.user_id, delivery_date, target_kcal, kcal * portions AS meal_kcal,
       (sum(meal_kcal) OVER so_far)::BIGINT - target_kcal AS excess_kcal
FROM schedules JOIN meal_orders o USING (order_id)
JOIN menus m ON m.menu_id = o.menu_id
JOIN targets t ON t.user_id = o.user_id
WINDOW so_far AS (PARTITION BY o.user_id, delivery_date ORDER BY ordered_at, order_id, schedule_id)
QUALIFY excess_kcal > 0
