WITH latest AS (
    SELECT user_id, nutritionist_id, target_kcal, protein_g, fat_g, carb_g, request_id AS last_request_id
    FROM $nutrition_targets JOIN requests USING (request_id, user_id) WHERE reject_code IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT * FROM latest UNION ALL SELECT *, NULL FROM targets ANTI JOIN latest USING (user_id)
