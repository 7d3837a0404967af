SELECT request_id, user_id, if(lower(status) <> 'melihat-lihat', coalesce(lines, 0), NULL) AS delivered_orders,
       CASE WHEN status IS NULL THEN 'USER_NOT_FOUND' WHEN lower(status) = 'melihat-lihat' THEN 'NOT_SUBSCRIBED'
            WHEN lines IS NULL THEN 'NO_DELIVERED_ORDERS' END AS reject_code
FROM (SELECT DISTINCT * FROM requests WHERE kind = 'receipt')
LEFT JOIN users USING (user_id)
LEFT JOIN (
    SELECT o.user_id, count(*) AS lines FROM $trips JOIN meal_orders o USING (order_id) WHERE delivered GROUP BY ALL
) USING (user_id)
