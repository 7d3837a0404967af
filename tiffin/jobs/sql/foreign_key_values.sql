-- Every foreign key value of every stored row.
SELECT 'targets' AS child, 'user_id' AS column_name, user_id AS child_id, 'users' AS parent, user_id AS parent_id,
       'cascade' AS action, NULL AS role FROM targets
UNION ALL SELECT 'targets', 'nutritionist_id', user_id, 'staff', nutritionist_id, 'restrict', 'nutritionist'
FROM targets
UNION ALL SELECT 'allergies', 'user_id', allergy_id, 'users', user_id, 'cascade', NULL FROM allergies
UNION ALL SELECT 'stock', 'admin_id', stock_id, 'staff', admin_id, 'restrict', 'admin' FROM stock
UNION ALL SELECT 'recipes', 'menu_id', recipe_id, 'menus', menu_id, 'cascade', NULL FROM recipes
UNION ALL SELECT 'recipes', 'stock_id', recipe_id, 'stock', stock_id, 'cascade', NULL FROM recipes
UNION ALL SELECT 'meal_orders', 'user_id', order_id, 'users', user_id, 'restrict', NULL FROM meal_orders
UNION ALL SELECT 'meal_orders', 'menu_id', order_id, 'menus', menu_id, 'restrict', NULL FROM meal_orders
UNION ALL SELECT 'schedules', 'order_id', schedule_id, 'meal_orders', order_id, 'set null', NULL FROM schedules
UNION ALL SELECT 'schedules', 'user_id', schedule_id, 'users', user_id, 'restrict', NULL FROM schedules
UNION ALL SELECT 'schedules', 'menu_id', schedule_id, 'menus', menu_id, 'restrict', NULL FROM schedules
UNION ALL SELECT 'schedules', 'courier_id', schedule_id, 'staff', courier_id, 'restrict', 'courier' FROM schedules
UNION ALL SELECT 'deliveries', 'schedule_id', delivery_id, 'schedules', schedule_id, 'cascade', NULL FROM deliveries
UNION ALL SELECT 'deliveries', 'courier_id', delivery_id, 'staff', courier_id, 'restrict', 'courier' FROM deliveries
