WITH rekeys AS (
    SELECT edit_id, turn, table_name, if(table_name = 'users', user_id, menu_id) AS old_key,
           if(table_name = 'users', new_user_id, new_menu_id) AS new_key
    FROM $distinct_edits WHERE kind = 'rekey' AND table_name IN ('users', 'menus')
), checked AS (
    SELECT edit_id, table_name, old_key, new_key, CASE
        WHEN NOT EXISTS (FROM $stored_keys k WHERE k.table_name = a.table_name AND k.row_id = a.old_key)
            THEN 'NOT_FOUND'
        WHEN new_key IS NULL THEN 'NULL_VALUE'
        WHEN EXISTS (FROM $stored_keys k WHERE k.table_name = a.table_name AND k.row_id = a.new_key) OR EXISTS (
            FROM rekeys b
            WHERE b.table_name = a.table_name AND b.turn < a.turn AND (b.old_key = a.old_key OR b.new_key = a.new_key)
        ) OR (table_name = 'users' AND (SELECT count(*) FROM targets WHERE user_id IN (old_key, new_key)) = 2)
            THEN 'DUPLICATE_KEY' END AS reject_code
    FROM rekeys a
)
SELECT *, (
    SELECT count(*) FROM $foreign_key_values WHERE parent = table_name AND parent_id = old_key AND reject_code IS NULL
) AS rows_changed
FROM checked
