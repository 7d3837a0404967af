SELECT table_name, row_id AS key_value, count(*) AS holders, count(*) - count(edit_id) AS stored_rows,
       min(edit_id) AS first_edit_id
FROM (
    SELECT table_name, row_id, NULL AS edit_id FROM $stored_keys
    UNION ALL
    SELECT table_name, CASE table_name WHEN 'users' THEN user_id WHEN 'menus' THEN menu_id ELSE stock_id END, edit_id
    FROM $distinct_edits WHERE kind = 'insert'
)
WHERE table_name IN ('users', 'menus', 'stock') AND row_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
