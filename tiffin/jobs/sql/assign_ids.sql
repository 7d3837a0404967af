SELECT edit_id, table_name,
       (SELECT coalesce(max(row_id), 0) FROM $stored_keys k WHERE k.table_name = e.table_name)
       + row_number() OVER (PARTITION BY table_name ORDER BY turn) AS new_id
FROM $distinct_edits e WHERE kind = 'insert' AND table_name IN ('meal_orders', 'deliveries', 'allergies')
