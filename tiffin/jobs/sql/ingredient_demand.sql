SELECT delivery_date, stock_id, unit, sum(amount * portions)::BIGINT AS demand, count(DISTINCT schedule_id) AS meals,
       count(DISTINCT o.menu_id) AS dishes
FROM schedules JOIN meal_orders o USING (order_id) JOIN recipes r ON r.menu_id = o.menu_id JOIN stock USING (stock_id)
WHERE portions >= 1 GROUP BY ALL
