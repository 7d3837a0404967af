SELECT request_id, delivery_date, order_kcal, coalesce(d.scheduled_kcal, 0) AS scheduled_kcal, target_kcal,
       CASE WHEN target_kcal IS NULL THEN 'NO_TARGET'
            WHEN coalesce(d.scheduled_kcal, 0) + order_kcal > target_kcal THEN 'CALORIE_CAP' END AS reject_code
FROM $quote_orders q JOIN $order_requests USING (request_id)
LEFT JOIN targets USING (user_id)
LEFT JOIN $daily_calories d USING (user_id, delivery_date)
WHERE q.reject_code IS NULL
