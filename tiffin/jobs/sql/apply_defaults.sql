SELECT edit_id, name AS column_name, table_name,
       coalesce(fixed, strftime(edited_at, '%Y-%m-%d %H:%M:%S')) AS default_value
FROM $distinct_edits
JOIN (VALUES
    ('menus', 'kcal', '0'), ('users', 'status', 'melihat-lihat'), ('stock', 'quantity', '0'),
    ('stock', 'loose_grams', '0'), ('deliveries', 'status', 'sedang diantar'), ('meal_orders', 'ordered_at', NULL)
) defaults(table_name, name, fixed) USING (table_name)
ANTI JOIN $payload_entries USING (edit_id, name)
WHERE kind = 'insert' AND json_valid(payload) AND ltrim(payload) LIKE '{%'
