SELECT user_id, date_trunc('month', first_date)::DATE AS month_start, count(*) AS billed_orders,
       sum(total_price)::BIGINT AS amount,
       (sum(amount) OVER (PARTITION BY user_id ORDER BY month_start))::BIGINT AS amount_to_date
FROM meal_orders
JOIN (SELECT order_id, min(delivery_date) AS first_date FROM $trips WHERE delivered GROUP BY ALL) USING (order_id)
GROUP BY 1, 2
