WITH drawn AS (
    SELECT stock.*, coalesce(total, 0)::BIGINT AS used,
           if(unit = 'kg', greatest(ceil((used - loose_grams) / 1000), 0), 0)::BIGINT AS borrowed
    FROM stock LEFT JOIN (
        SELECT stock_id, sum(amount * portions) AS total
        FROM meal_orders JOIN recipes USING (menu_id) WHERE portions >= 1 GROUP BY ALL
    ) USING (stock_id)
)
SELECT stock_id, unit, used, quantity - if(unit = 'kg', borrowed, used) AS quantity,
       loose_grams + if(unit = 'kg', 1000 * borrowed - used, 0) AS loose_grams
FROM drawn
