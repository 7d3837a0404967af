SELECT o.edit_id, reject_code, row_id AS user_id, new['user_name'] AS user_name, new['age']::BIGINT AS age,
       new['address'] AS address, new['weight_kg']::DECIMAL(5, 2) AS weight_kg,
       new['height_cm']::DECIMAL(5, 2) AS height_cm,
       lower(new['sex']) AS sex,
       if(reject_code IS NULL, coalesce(lower(new['status']), 'melihat-lihat'), NULL) AS status
FROM $insert_outcomes o
LEFT JOIN (SELECT edit_id, map(list(name), list(text)) AS new FROM $payload_entries GROUP BY ALL) p
    ON p.edit_id = if(reject_code IS NULL, o.edit_id, NULL)
WHERE table_name = 'users'
