WITH days AS (
    -- Folds each day's requests into [scheduled calories, requests granted].
    SELECT user_id, delivery_date, target_kcal, count(*) AS asked, list_reduce(
        list([order_kcal, 1] ORDER BY request_id),
        lambda day, wish: if(day[1] + wish[1] <= target_kcal, [day[1] + wish[1], day[2] + 1], day),
        [scheduled_kcal, 0]
    ) AS final
    FROM $check_calorie_cap JOIN $order_requests USING (request_id)
    WHERE target_kcal IS NOT NULL GROUP BY user_id, delivery_date, target_kcal, scheduled_kcal
)
SELECT user_id, delivery_date, final[2] AS granted_requests, asked - final[2] AS refused_requests,
       final[1] AS scheduled_kcal, target_kcal - final[1] AS remaining_kcal
FROM days
