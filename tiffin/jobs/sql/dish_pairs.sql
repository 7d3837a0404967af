WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY menu_id) AS holding
    FROM (SELECT DISTINCT o.user_id, delivery_date, o.menu_id FROM schedules JOIN meal_orders o USING (order_id)
        WHERE portions >= 1)
)
SELECT a.menu_id AS menu_id_a, b.menu_id AS menu_id_b, count(*) AS baskets, a.holding AS baskets_a,
       b.holding AS baskets_b,
       count(*) * (SELECT count(DISTINCT (user_id, delivery_date)) FROM held) / (a.holding * b.holding) AS lift
FROM held a JOIN held b USING (user_id, delivery_date)
WHERE a.menu_id < b.menu_id
GROUP BY a.menu_id, b.menu_id, a.holding, b.holding HAVING count(*) >= 3
