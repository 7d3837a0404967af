SELECT u.*,
       (SELECT count(*) FROM meal_orders o WHERE o.user_id = u.user_id) AS order_count,
       (SELECT max(ordered_at) FROM meal_orders o WHERE o.user_id = u.user_id) AS last_ordered_at,
       (SELECT count(*) FROM schedules s WHERE s.user_id = u.user_id AND order_id IS NULL) AS unlinked_schedules,
       (SELECT count(*) FROM allergies a WHERE a.user_id = u.user_id AND allergy = '') AS empty_allergies
FROM users u
