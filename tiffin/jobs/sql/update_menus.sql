SELECT menu_id, coalesce(new['menu_name'], menu_name) AS menu_name, coalesce(new['price']::BIGINT, price) AS price,
       coalesce(new['kcal']::BIGINT, kcal) AS kcal,
       if(map_contains(new, 'allergen_category'), new['allergen_category'], allergen_category) AS allergen_category,
       coalesce(new['ingredients'], ingredients) AS ingredients, coalesce(edits_applied, 0) AS edits_applied
FROM menus LEFT JOIN $latest_values ON table_name = 'menus' AND row_id = menu_id
