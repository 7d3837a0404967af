-- The amount of each stocked ingredient in one portion of a dish.
SELECT menu_id, stock_id, balance, sum(amount) AS amount FROM recipes JOIN $balances USING (stock_id) GROUP BY ALL
