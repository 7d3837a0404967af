SELECT request_id, r.user_id, requested_at::DATE AS for_date, target_kcal,
       if(target_kcal IS NULL, NULL, coalesce(d.scheduled_kcal, 0)) AS scheduled_kcal,
       target_kcal - coalesce(d.scheduled_kcal, 0) AS remaining_kcal,
       if(target_kcal IS NULL, 'NO_TARGET', NULL) AS reject_code
FROM (SELECT DISTINCT * FROM requests WHERE kind = 'recommend') r
LEFT JOIN targets USING (user_id)
LEFT JOIN $daily_calories d ON d.user_id = r.user_id AND delivery_date = requested_at::DATE
