-- The key of every stored row.
SELECT 'staff' AS table_name, staff_id AS row_id FROM staff
UNION ALL SELECT 'users', user_id FROM users
UNION ALL SELECT 'targets', user_id FROM targets
UNION ALL SELECT 'allergies', allergy_id FROM allergies
UNION ALL SELECT 'menus', menu_id FROM menus
UNION ALL SELECT 'stock', stock_id FROM stock
UNION ALL SELECT 'recipes', recipe_id FROM recipes
UNION ALL SELECT 'meal_orders', order_id FROM meal_orders
UNION ALL SELECT 'schedules', schedule_id FROM schedules
UNION ALL SELECT 'deliveries', delivery_id FROM deliveries
