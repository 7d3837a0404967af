SELECT delivery_id, o.user_id, order_id, user_name, menu_name, total_price
FROM $trips JOIN meal_orders o USING (order_id)
JOIN users u ON u.user_id = o.user_id
JOIN menus m ON m.menu_id = o.menu_id
WHERE delivered AND lower(status) <> 'melihat-lihat'
    AND o.user_id IN (SELECT user_id FROM requests WHERE kind = 'receipt')
