SELECT delivery_id, delivery_date, courier_id, staff_name AS courier_name, coalesce(o.user_id, t.user_id) AS user_id,
       user_name, address, menu_name, slot, portions, greatest(DATE '2024-01-15' - delivery_date, 0) AS days_overdue
FROM $trips t
LEFT JOIN meal_orders o USING (order_id)
LEFT JOIN staff ON staff_id = courier_id
LEFT JOIN users u ON u.user_id = coalesce(o.user_id, t.user_id)
LEFT JOIN menus m ON m.menu_id = coalesce(o.menu_id, t.menu_id)
WHERE in_transit
