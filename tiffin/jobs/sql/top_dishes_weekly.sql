WITH sales AS (
    SELECT date_trunc('week', ordered_at)::DATE AS week_start, lower(slot) AS slot, menu_id, menu_name,
           sum(portions)::BIGINT AS portions, sum(total_price)::BIGINT AS revenue
    FROM meal_orders JOIN menus USING (menu_id) WHERE portions >= 1 GROUP BY ALL
), ranked AS (
    SELECT *, row_number()
        OVER (PARTITION BY week_start, slot ORDER BY portions DESC, revenue DESC, menu_id) AS sales_rank
    FROM sales
)
SELECT r.week_start, r.slot, r.sales_rank, r.menu_id, r.menu_name, r.portions, r.revenue, p.sales_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.slot = r.slot AND p.menu_id = r.menu_id AND p.week_start = r.week_start - 7
WHERE r.sales_rank <= 10
