SELECT user_id, menu_id, bool_or(by_category) AS by_category, bool_or(by_ingredient) AS by_ingredient
FROM $clashes GROUP BY ALL
