SELECT user_id, (SELECT max(ordered_at) FROM meal_orders o WHERE o.user_id = users.user_id) AS last_ordered_at,
       NULL AS reject_code
FROM users
WHERE lower(status) = 'berlangganan' AND user_id NOT IN (
    SELECT o.user_id FROM meal_orders o LEFT JOIN schedules USING (order_id)
    WHERE ordered_at >= DATE '2024-01-15' - 28 OR delivery_date >= DATE '2024-01-15'
)
