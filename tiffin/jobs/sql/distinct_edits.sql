-- The edit log without its copies, and each edit's place in time.
SELECT *, row_number() OVER (ORDER BY edited_at, edit_id) AS turn FROM (SELECT DISTINCT * FROM edits)
