WITH refused AS (
    SELECT request_id, s.reject_code, user_id, menu_id, portions, price, s.delivery_date,
           target_kcal - scheduled_kcal AS kcal_left
    FROM $screen_orders s JOIN $order_requests USING (request_id) JOIN $check_calorie_cap USING (request_id)
    JOIN menus USING (menu_id)
    WHERE s.reject_code IN ('CALORIE_CAP', 'ALLERGEN', 'OUT_OF_STOCK')
), passing AS (
    SELECT request_id, m.menu_id AS other_id, m.price - r.price AS extra
    FROM refused r
    JOIN users u ON u.user_id = r.user_id AND lower(status) = 'berlangganan'
    JOIN menus m ON m.menu_id <> r.menu_id AND kcal * portions <= kcal_left
    SEMI JOIN $free_couriers f ON f.delivery_date = r.delivery_date
    ANTI JOIN $clashes c ON c.user_id = r.user_id AND c.menu_id = m.menu_id
    ANTI JOIN $dish_needs n ON n.menu_id = m.menu_id AND amount * portions > balance
)
SELECT request_id, reject_code, count(other_id) AS candidates,
       first(other_id ORDER BY abs(extra), extra, other_id) AS substitute_menu_id,
       first(extra * portions ORDER BY abs(extra), extra) AS price_change
FROM refused LEFT JOIN passing USING (request_id) GROUP BY ALL
