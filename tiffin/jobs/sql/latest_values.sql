-- Per updated row: its valid edits, and a map from each column they name to its last value.
WITH updates AS (
    SELECT *, CASE table_name WHEN 'users' THEN user_id WHEN 'menus' THEN menu_id
                              WHEN 'stock' THEN stock_id WHEN 'recipes' THEN recipe_id END AS row_id
    FROM $valid_edits WHERE kind = 'update'
), winners AS (
    SELECT table_name, row_id, name, arg_max_null(text, turn) AS text
    FROM updates JOIN $payload_entries USING (edit_id) GROUP BY ALL
)
SELECT table_name, row_id, edits_applied, last_edited_at, new
FROM (SELECT table_name, row_id, count(*) AS edits_applied, max(edited_at) AS last_edited_at FROM updates GROUP BY ALL)
LEFT JOIN (SELECT table_name, row_id, map(list(name), list(text)) AS new FROM winners GROUP BY ALL)
    USING (table_name, row_id)
