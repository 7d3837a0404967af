SELECT recipe_id, menu_id, stock_id, coalesce(new['amount']::BIGINT, amount) AS amount,
       if(new['amount'] IS NULL, 'KEPT', 'UPDATED') AS outcome
FROM recipes
ANTI JOIN (FROM edits WHERE table_name = 'recipes' AND kind = 'delete') USING (recipe_id)
LEFT JOIN $latest_values ON table_name = 'recipes' AND row_id = recipe_id
UNION ALL
SELECT row_id, menu_id, stock_id, try_cast(text AS BIGINT), 'INSERTED'
FROM $insert_outcomes JOIN $distinct_edits USING (edit_id, table_name) JOIN $payload_entries USING (edit_id)
WHERE table_name = 'recipes' AND reject_code IS NULL AND name = 'amount'
