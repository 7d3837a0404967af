-- The users after all valid updates.
SELECT user_id, coalesce(new['user_name'], user_name) AS user_name, coalesce(new['age']::BIGINT, age) AS age,
       coalesce(new['address'], address) AS address,
       coalesce(new['weight_kg']::DECIMAL(5, 2), weight_kg) AS weight_kg,
       coalesce(new['height_cm']::DECIMAL(5, 2), height_cm) AS height_cm,
       coalesce(lower(new['sex']), sex) AS sex, coalesce(lower(new['status']), status) AS status,
       coalesce(edits_applied, 0) AS edits_applied, last_edited_at
FROM users LEFT JOIN $latest_values ON table_name = 'users' AND row_id = user_id
