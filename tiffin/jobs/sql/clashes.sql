-- Every allergy with every dish that it clashes with.
SELECT allergy_id, user_id, menu_id,
       coalesce(lower(allergy) LIKE '%' || lower(allergen_category) || '%', false) AS by_category,
       lower(ingredients) LIKE '%' || lower(allergy) || '%' AS by_ingredient
FROM allergies, menus
WHERE by_category OR by_ingredient
