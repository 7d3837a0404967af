WITH deletes AS (
    SELECT edit_id, turn, table_name, CASE table_name
        WHEN 'users' THEN user_id WHEN 'menus' THEN menu_id WHEN 'stock' THEN stock_id WHEN 'recipes' THEN recipe_id
        WHEN 'staff' THEN staff_id WHEN 'meal_orders' THEN order_id WHEN 'schedules' THEN schedule_id END AS row_id
    FROM $distinct_edits
    WHERE kind = 'delete' AND table_name IN ('users', 'menus', 'stock', 'recipes', 'staff', 'meal_orders', 'schedules')
), checked AS (
    SELECT *, CASE WHEN stored IS NULL THEN 'NOT_FOUND' WHEN restricting > 0 THEN 'RESTRICTED'
                   WHEN turn > min(turn) OVER (PARTITION BY table_name, row_id)
                       THEN 'ALREADY_DELETED' END AS reject_code
    FROM deletes
    LEFT JOIN (SELECT *, true AS stored FROM $stored_keys) USING (table_name, row_id)
    LEFT JOIN (
        SELECT parent AS table_name, parent_id AS row_id, count(*) FILTER (action = 'restrict') AS restricting,
               count(*) FILTER (action = 'cascade') AS cascading, count(*) FILTER (action = 'set null') AS nulling
        FROM $foreign_key_values GROUP BY ALL
    ) USING (table_name, row_id)
)
SELECT edit_id, table_name, row_id, reject_code, if(reject_code IS NULL, coalesce(cascading, 0), 0) AS rows_cascaded,
       if(reject_code IS NULL, coalesce(nulling, 0), 0) AS rows_nulled
FROM checked
