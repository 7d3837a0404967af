WITH counted AS (
    SELECT stock_id, coalesce(new['ingredient'], ingredient) AS ingredient, coalesce(lower(new['unit']), unit) AS unit,
           coalesce(new['quantity']::BIGINT, quantity) AS quantity,
           coalesce(new['loose_grams']::BIGINT, loose_grams) AS loose_grams
    FROM stock LEFT JOIN $latest_values ON table_name = 'stock' AND row_id = stock_id
)
SELECT stock_id, ingredient, unit, quantity - borrowed_kg AS quantity, loose_grams + 1000 * borrowed_kg AS loose_grams,
       borrowed_kg
FROM (SELECT *, if(unit = 'kg' AND loose_grams < 0, ceil(-loose_grams / 1000), 0)::BIGINT AS borrowed_kg FROM counted)
