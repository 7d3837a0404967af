SELECT o.user_id, delivery_date, count(*) AS meals, sum(kcal * portions)::BIGINT AS scheduled_kcal
FROM schedules JOIN meal_orders o USING (order_id) JOIN menus m ON m.menu_id = o.menu_id
GROUP BY ALL
