WITH worked_out AS (
    -- Macros in whole hundredths of a gram, which keeps the rounding exact.
    SELECT *, sign(kcal) * ((15 * abs(kcal) + 2) // 4) AS protein, sign(kcal) * ((50 * abs(kcal) + 9) // 18) AS fat,
           15 * kcal AS carb,
           CASE WHEN kcal IS NULL THEN 'INCOMPLETE_PROFILE' WHEN abs(carb) > 99999 THEN 'OUT_OF_RANGE'
                WHEN nutritionist_id IS NULL THEN 'NULL_VALUE'
                WHEN nutritionist_id NOT IN (SELECT staff_id FROM staff WHERE staff_role = 'nutritionist')
                    THEN 'MISSING_PARENT'
           END AS reject_code
    FROM (SELECT DISTINCT * FROM requests WHERE kind = 'target') LEFT JOIN $energy_needs USING (user_id)
)
SELECT request_id, user_id, if(reject_code IS NULL, kcal, NULL)::BIGINT AS target_kcal,
       (if(reject_code IS NULL, protein, NULL)::INT * 0.01)::DECIMAL(5, 2) AS protein_g,
       (if(reject_code IS NULL, fat, NULL)::INT * 0.01)::DECIMAL(5, 2) AS fat_g,
       (if(reject_code IS NULL, carb, NULL)::INT * 0.01)::DECIMAL(5, 2) AS carb_g, reject_code
FROM worked_out
