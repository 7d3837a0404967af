SELECT request_id, menu_id, user_id, for_date, user_name, target_kcal, scheduled_kcal, remaining_kcal, menu_name, kcal,
       price
FROM $remaining_calories JOIN users USING (user_id) JOIN menus ON kcal <= remaining_kcal
ANTI JOIN $clashes USING (user_id, menu_id)
