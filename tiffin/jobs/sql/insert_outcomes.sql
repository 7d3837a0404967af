-- The reject code or new key of every insert, imported orders aside.
WITH alone AS (
    SELECT edit_id, turn, table_name,
           CASE table_name WHEN 'users' THEN user_id WHEN 'menus' THEN menu_id
                           WHEN 'stock' THEN stock_id END AS own_key,
           CASE WHEN edit_id IN (SELECT edit_id FROM $check_columns) THEN 'INVALID_ROW'
                WHEN CASE table_name
                    WHEN 'allergies' THEN user_id IN (SELECT user_id FROM users)
                    WHEN 'stock' THEN staff_id IN (SELECT staff_id FROM staff WHERE staff_role = 'admin')
                    WHEN 'recipes' THEN menu_id IN (SELECT menu_id FROM menus)
                        AND stock_id IN (SELECT stock_id FROM stock)
                    WHEN 'deliveries' THEN schedule_id IN (SELECT schedule_id FROM schedules)
                        AND staff_id IN (SELECT staff_id FROM staff WHERE staff_role = 'courier')
                    ELSE true END IS NOT TRUE THEN 'MISSING_PARENT' END AS fault
    FROM $distinct_edits WHERE kind = 'insert'
), checked AS (
    SELECT *, coalesce(fault, CASE
        WHEN EXISTS (FROM $stored_keys k WHERE k.table_name = a.table_name AND k.row_id = a.own_key)
          OR EXISTS (FROM alone b
              WHERE b.table_name = a.table_name AND b.own_key = a.own_key AND b.turn < a.turn AND b.fault IS NULL)
        THEN 'DUPLICATE_KEY' END) AS reject_code
    FROM alone a
), largest AS (
    SELECT table_name, max(row_id) AS largest
    FROM (FROM $stored_keys UNION ALL SELECT table_name, own_key FROM checked WHERE reject_code IS NULL) GROUP BY ALL
)
SELECT edit_id, table_name, reject_code, CASE WHEN reject_code IS NULL THEN coalesce(own_key, coalesce(largest, 0)
       + count(*) FILTER (reject_code IS NULL AND own_key IS NULL)
           OVER (PARTITION BY table_name ORDER BY turn)) END AS row_id
FROM checked LEFT JOIN largest USING (table_name)
