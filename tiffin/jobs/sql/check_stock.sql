SELECT request_id, count(*) FILTER (amount * portions > balance) AS short_ingredients,
       if(short_ingredients > 0, 'OUT_OF_STOCK', NULL) AS reject_code
FROM $order_requests LEFT JOIN $dish_needs USING (menu_id) WHERE portions >= 1 GROUP BY request_id
