SELECT request_id, menu_id, (SELECT count(*) FROM meal_orders o WHERE o.menu_id = r.menu_id) AS order_count,
       price::HUGEINT * (SELECT count(*) FROM menus) > (SELECT sum(price) FROM menus) AS above_average,
       if(EXISTS (FROM meal_orders o WHERE o.menu_id = r.menu_id), NULL, 'NO_ORDERS') AS reject_code
FROM (SELECT DISTINCT * FROM requests WHERE kind = 'recap') r LEFT JOIN menus USING (menu_id)
