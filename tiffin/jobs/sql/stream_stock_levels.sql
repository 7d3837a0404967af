SELECT stock_id, count(DISTINCT order_id) AS order_count, used, quantity, loose_grams,
       max(ordered_at) AS last_ordered_at
FROM $deduct_stock JOIN recipes USING (stock_id) JOIN meal_orders USING (menu_id)
WHERE portions >= 1 GROUP BY ALL
