SELECT user_id, nutritionist_id, target_kcal, kcal::BIGINT AS formula_kcal, target_kcal - formula_kcal AS drift_kcal,
       (SELECT count(*) FROM $daily_calories d WHERE d.user_id = t.user_id AND scheduled_kcal > e.kcal) AS days_over
FROM targets t JOIN $energy_needs e USING (user_id) WHERE abs(target_kcal - kcal) > 150
