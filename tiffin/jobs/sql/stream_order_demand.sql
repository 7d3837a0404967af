SELECT date_trunc('hour', requested_at) AS hour_start, menu_id, count(*) AS request_count,
       sum(portions)::BIGINT AS portions,
       count(*) FILTER (clashes > 0) AS allergen_requests
FROM $order_requests JOIN $check_allergens USING (request_id) SEMI JOIN menus USING (menu_id)
WHERE portions >= 1 GROUP BY ALL
