WITH days AS (
    SELECT stock_id, admin_id, balance, back, coalesce(sum(need), 0) AS used
    FROM $balances CROSS JOIN range(28) window_days(back)
    LEFT JOIN (
        SELECT stock_id, (SELECT max(ordered_at)::DATE FROM meal_orders) - ordered_at::DATE AS back,
               amount * portions AS need
        FROM meal_orders JOIN recipes USING (menu_id) WHERE portions >= 1
    ) USING (stock_id, back)
    GROUP BY ALL
)
SELECT stock_id, admin_id, balance, sum(used)::BIGINT AS recent_use, max(used)::BIGINT AS peak_daily_use,
       if(recent_use > 0, balance * 28 / recent_use, NULL) AS days_of_cover
FROM days GROUP BY stock_id, admin_id, balance
