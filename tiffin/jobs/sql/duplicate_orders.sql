WITH marked AS (
    SELECT *, coalesce(ordered_at <= lag(ordered_at) OVER alike + INTERVAL 60 SECOND, false) AS is_repeat
    FROM meal_orders
    WINDOW alike AS (PARTITION BY user_id, menu_id, lower(slot), portions ORDER BY ordered_at, order_id)
), traced AS (
    SELECT *, max(if(is_repeat, NULL, {'at': ordered_at, 'id': order_id})) OVER alike AS original
    FROM marked WINDOW alike AS (PARTITION BY user_id, menu_id, lower(slot), portions ORDER BY ordered_at, order_id)
)
SELECT order_id, original.id AS original_order_id, user_id,
       (epoch_us(ordered_at) - epoch_us(original.at)) // 1000000 AS seconds_after, total_price
FROM traced WHERE is_repeat
