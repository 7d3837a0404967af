SELECT * EXCLUDE (edits_applied) FROM $updated_users
