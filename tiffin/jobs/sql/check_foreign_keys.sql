SELECT child AS table_name, column_name, child_id AS row_id, parent_id AS missing_value
FROM $foreign_key_values
WHERE parent_id IS NOT NULL AND (
    NOT EXISTS (FROM $stored_keys k WHERE k.table_name = parent AND k.row_id = parent_id)
    OR EXISTS (FROM staff WHERE staff_id = parent_id AND staff_role <> role)
)
