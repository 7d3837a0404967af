SELECT delivery_id, order_id, o.user_id, o.menu_id, delivery_date, courier_id, min(a.allergy_id) AS allergy_id
FROM $trips t
JOIN meal_orders o USING (order_id)
JOIN $update_menus m ON m.menu_id = o.menu_id
JOIN allergies a ON a.user_id = o.user_id
ANTI JOIN $clashes c ON c.user_id = o.user_id AND c.menu_id = o.menu_id
WHERE in_transit
  AND (lower(allergy) LIKE '%' || lower(allergen_category) || '%'
      OR lower(ingredients) LIKE '%' || lower(allergy) || '%')
GROUP BY ALL
