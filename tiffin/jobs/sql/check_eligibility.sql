SELECT request_id, user_id, lower(status) = 'berlangganan' AS subscribed, target_kcal IS NOT NULL AS has_target,
       CASE WHEN NOT subscribed THEN 'NOT_SUBSCRIBED' WHEN NOT has_target THEN 'NO_TARGET' END AS reject_code
FROM $order_requests LEFT JOIN users USING (user_id) LEFT JOIN targets USING (user_id)
