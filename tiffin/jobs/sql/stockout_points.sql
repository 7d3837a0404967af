WITH served AS (
    SELECT stock_id, request_id, requested_at, amount * portions AS need,
           sum(need) OVER (PARTITION BY stock_id ORDER BY requested_at, request_id) > balance AS short
    FROM $order_requests JOIN $dish_needs USING (menu_id) WHERE portions >= 1
)
SELECT stock_id, balance, coalesce(sum(need), 0)::BIGINT AS total_demand,
       greatest(total_demand - balance, 0) AS shortfall,
       count(*) FILTER (short) AS short_requests,
       first(request_id ORDER BY requested_at, request_id) FILTER (short) AS first_short_request_id,
       min(requested_at) FILTER (short) AS runs_out_at
FROM $balances LEFT JOIN served USING (stock_id) GROUP BY stock_id, balance
