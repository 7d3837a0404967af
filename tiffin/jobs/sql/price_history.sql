WITH taken AS (
    SELECT menu_id, ordered_at::DATE AS day, total_price // portions AS paid
    FROM meal_orders WHERE portions >= 1 AND total_price > 0 AND total_price % portions = 0
), days AS (
    SELECT menu_id, day, paid AS unit_price FROM taken GROUP BY menu_id, day, paid
    QUALIFY row_number() OVER (PARTITION BY menu_id, day ORDER BY count(*) DESC, paid DESC) = 1
), periods AS (
    SELECT menu_id, day AS valid_from, lead(day) OVER (PARTITION BY menu_id ORDER BY day) AS valid_to, unit_price
    FROM (FROM days QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY menu_id ORDER BY day))
)
SELECT menu_id, valid_from, valid_to, unit_price, count(*) AS order_count,
       count(*) FILTER (paid <> unit_price) AS off_price_orders
FROM periods JOIN taken USING (menu_id)
WHERE day >= valid_from AND (valid_to IS NULL OR day < valid_to)
GROUP BY ALL
