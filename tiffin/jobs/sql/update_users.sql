SELECT * EXCLUDE (last_edited_at) FROM $updated_users
