SELECT CASE grouping(month_start, slot, menu_id) WHEN 0 THEN 'DISH' WHEN 1 THEN 'SLOT' WHEN 3
    THEN 'MONTH' ELSE 'TOTAL' END AS grain,
       month_start, slot, menu_id, count(*) AS order_count, count(DISTINCT user_id) AS customers,
       sum(portions)::BIGINT AS portions, sum(total_price)::BIGINT AS booked_revenue,
       sum(if(delivered, total_price, 0))::BIGINT AS delivered_revenue
FROM (
    SELECT * REPLACE (lower(slot) AS slot), date_trunc('month', ordered_at)::DATE AS month_start,
           order_id IN (SELECT order_id FROM $trips WHERE delivered) AS delivered
    FROM meal_orders
)
GROUP BY ROLLUP (month_start, slot, menu_id) HAVING count(*) > 0
