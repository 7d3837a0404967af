SELECT *, portions / sum(portions) OVER (PARTITION BY delivery_date, slot) AS slot_share
FROM (
    SELECT delivery_date, lower(slot) AS slot, o.menu_id, menu_name, count(*) AS meals,
           sum(portions)::BIGINT AS portions,
           count(DISTINCT o.user_id) AS customers
    FROM schedules JOIN meal_orders o USING (order_id) LEFT JOIN menus m ON m.menu_id = o.menu_id
    WHERE portions >= 1 GROUP BY ALL
)
