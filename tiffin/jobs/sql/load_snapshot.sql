WITH sound_staff AS (
    SELECT *, lower(staff_role) IN ('admin', 'nutritionist', 'courier')
        AND coalesce(length(staff_name), 0) <= 100 AS kept
    FROM staff
), sound_users AS (
    SELECT *, length(user_name) <= 100 AND length(address) <= 255 AND lower(sex) IN ('l', 'p')
              AND lower(status) IN ('melihat-lihat', 'berlangganan') AS kept
    FROM users
), sound_menus AS (
    SELECT *, length(menu_name) <= 100 AND kcal >= 0 AND coalesce(length(allergen_category), 0) <= 100 AS kept
    FROM menus
), user_ids AS (SELECT user_id FROM sound_users WHERE kept
), menu_ids AS (SELECT menu_id FROM sound_menus WHERE kept
), courier_ids AS (SELECT staff_id FROM sound_staff WHERE kept AND staff_role = 'courier'
), sound_stock AS (
    SELECT stock_id, length(ingredient) <= 100 AND lower(unit) IN ('kg', 'pcs') AS valid,
           admin_id IN (SELECT staff_id FROM sound_staff WHERE kept AND staff_role = 'admin') AS linked
    FROM stock
), sound_orders AS (
    SELECT order_id, lower(slot) IN ('pagi', 'siang', 'malam') AS valid,
           user_id IN (FROM user_ids) AND menu_id IN (FROM menu_ids) AS linked
    FROM meal_orders
), sound_schedules AS (
    SELECT schedule_id, coalesce(length(dispatch_status), 0) <= 100 AS valid,
           user_id IN (FROM user_ids) AND menu_id IN (FROM menu_ids)
           AND (order_id IS NULL OR order_id IN (SELECT order_id FROM sound_orders WHERE valid AND linked))
           AND (courier_id IS NULL OR courier_id IN (FROM courier_ids)) AS linked
    FROM schedules
), checked(table_name, row_id, valid, linked) AS (
    SELECT 'staff', staff_id, kept, true FROM sound_staff
    UNION ALL SELECT 'users', user_id, kept, true FROM sound_users
    UNION ALL SELECT 'menus', menu_id, kept, true FROM sound_menus
    UNION ALL SELECT 'stock', * FROM sound_stock
    UNION ALL SELECT 'meal_orders', * FROM sound_orders
    UNION ALL SELECT 'schedules', * FROM sound_schedules
    UNION ALL SELECT 'allergies', allergy_id, length(allergy) <= 100, user_id IN (FROM user_ids) FROM allergies
    UNION ALL SELECT 'targets', user_id, true, user_id IN (FROM user_ids)
        AND nutritionist_id IN (SELECT staff_id FROM sound_staff WHERE kept AND staff_role = 'nutritionist')
        FROM targets
    UNION ALL SELECT 'recipes', recipe_id, amount >= 0, menu_id IN (FROM menu_ids)
        AND stock_id IN (SELECT stock_id FROM sound_stock WHERE valid AND linked) FROM recipes
    UNION ALL SELECT 'deliveries', delivery_id, length(status) <= 50 AND coalesce(length(order_status), 0) <= 50,
        courier_id IN (FROM courier_ids)
        AND schedule_id IN (SELECT schedule_id FROM sound_schedules WHERE valid AND linked) FROM deliveries
)
SELECT table_name, count(row_id) AS rows_read, count(*) FILTER (NOT valid) AS rows_invalid,
       count(*) FILTER (valid AND NOT linked) AS rows_orphaned, count(*) FILTER (valid AND linked) AS rows_kept,
       sum(if(valid AND linked, row_id, 0))::DECIMAL(38, 0) AS key_sum
FROM unnest(['staff', 'users', 'targets', 'allergies', 'menus', 'stock', 'recipes', 'meal_orders', 'schedules',
    'deliveries'])
    names(table_name)
LEFT JOIN checked USING (table_name)
GROUP BY ALL
