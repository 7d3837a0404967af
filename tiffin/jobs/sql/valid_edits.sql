-- The edits without a column violation.
SELECT * FROM $distinct_edits WHERE edit_id NOT IN (SELECT edit_id FROM $check_columns)
