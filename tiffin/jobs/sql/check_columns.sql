WITH rules(table_name, name, type, need, max_length, allowed) AS (VALUES
    ('users', 'user_name', 'text', 'required', 100, NULL),
    ('users', 'age', 'integer', 'required', NULL, NULL),
    ('users', 'address', 'text', 'required', 255, NULL),
    ('users', 'weight_kg', 'decimal', 'required', NULL, NULL),
    ('users', 'height_cm', 'decimal', 'required', NULL, NULL),
    ('users', 'sex', 'text', 'required', NULL, ['l', 'p']),
    ('users', 'status', 'text', 'default', NULL, ['melihat-lihat', 'berlangganan']),
    ('menus', 'menu_name', 'text', 'required', 100, NULL),
    ('menus', 'price', 'integer', 'required', NULL, NULL),
    ('menus', 'kcal', 'integer', 'default', NULL, NULL),
    ('menus', 'allergen_category', 'text', 'optional', 100, NULL),
    ('menus', 'ingredients', 'text', 'required', NULL, NULL),
    ('stock', 'ingredient', 'text', 'required', 100, NULL),
    ('stock', 'unit', 'text', 'required', NULL, ['kg', 'pcs']),
    ('stock', 'quantity', 'integer', 'default', NULL, NULL),
    ('stock', 'loose_grams', 'integer', 'default', NULL, NULL),
    ('recipes', 'amount', 'integer', 'required', NULL, NULL),
    ('allergies', 'allergy', 'text', 'required', 100, NULL),
    ('deliveries', 'status', 'text', 'default', 50, NULL),
    ('deliveries', 'order_status', 'text', 'optional', 50, NULL),
    ('meal_orders', 'slot', 'text', 'required', NULL, ['pagi', 'siang', 'malam']),
    ('meal_orders', 'portions', 'integer', 'required', NULL, NULL),
    ('meal_orders', 'ordered_at', 'time', 'default', NULL, NULL),
    ('meal_orders', 'total_price', 'integer', 'optional', NULL, NULL),
    ('meal_orders', 'delivery_date', 'date', 'optional', NULL, NULL),
    ('meal_orders', 'delivery_status', 'text', 'optional', 50, NULL)
), checked AS (
    SELECT *, coalesce(json_valid(payload) AND ltrim(payload) LIKE '{%', false) AS readable
    FROM $distinct_edits WHERE kind IN ('insert', 'update') AND table_name IN (SELECT table_name FROM rules)
)
SELECT edit_id, name AS column_name, table_name, CASE
    WHEN text IS NULL THEN CASE
        WHEN need <> 'optional' AND named OR need = 'required' AND kind = 'insert' THEN 'NULL_VALUE' END
    WHEN NOT list_contains(allowed, lower(text)) THEN 'BAD_ENUM'
    WHEN length(text) > max_length THEN 'TOO_LONG'
    WHEN name IN ('kcal', 'amount') AND try_cast(text AS BIGINT) < 0 THEN 'OUT_OF_RANGE'
    WHEN CASE type
        WHEN 'integer' THEN text SIMILAR TO '-?[0-9]+' AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'decimal' THEN text SIMILAR TO '-?[0-9]+([.][0-9]+)?' AND abs(try_cast(text AS DECIMAL(20, 2))) <= 999.99
        WHEN 'date' THEN strftime(try_cast(text AS DATE), '%Y-%m-%d') = text
        WHEN 'time' THEN strftime(try_cast(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text
        ELSE true END IS NOT TRUE THEN 'OUT_OF_RANGE'
END AS reject_code
FROM checked JOIN rules USING (table_name)
LEFT JOIN (SELECT *, true AS named FROM $payload_entries) USING (edit_id, name)
WHERE readable AND reject_code IS NOT NULL
UNION ALL
SELECT edit_id, 'payload', table_name, 'BAD_PAYLOAD' FROM checked WHERE NOT readable
