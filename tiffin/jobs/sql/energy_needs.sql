-- Every user's calories by the formula.
SELECT user_id,
       round(10 * weight_kg + 6.25 * height_cm - 5 * age::DECIMAL(24, 0) + if(sex = 'l', 5, -161))::HUGEINT AS kcal
FROM users
