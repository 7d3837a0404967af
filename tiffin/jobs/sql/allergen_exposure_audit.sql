SELECT order_id, user_id, menu_id, min(allergy_id) AS allergy_id,
       CASE WHEN order_id IN (SELECT order_id FROM $trips WHERE delivered) THEN 'DELIVERED'
            WHEN order_id IN (SELECT order_id FROM $trips WHERE in_transit) THEN 'IN_TRANSIT'
            ELSE 'NONE' END AS exposure
FROM meal_orders JOIN $clashes USING (user_id, menu_id)
GROUP BY order_id, user_id, menu_id
