WITH audience AS (SELECT user_id, target_kcal FROM users JOIN targets USING (user_id)
    WHERE lower(status) = 'berlangganan')
SELECT m.menu_id, count(c.user_id) AS allergic_users,
       count(*) FILTER (c.user_id IS NULL AND target_kcal < kcal) AS over_target_users,
       count(*) FILTER (c.user_id IS NULL AND target_kcal >= kcal) AS reachable_users
FROM menus m
LEFT JOIN audience a ON true
LEFT JOIN $allergen_conflicts c ON c.user_id = a.user_id AND c.menu_id = m.menu_id
GROUP BY ALL
