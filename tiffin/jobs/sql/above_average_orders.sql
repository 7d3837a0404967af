SELECT order_id, user_id, menu_id, total_price
FROM meal_orders WHERE menu_id IN (SELECT menu_id FROM $menu_recap_status WHERE above_average)
