SELECT r.request_id, r.user_id, o.request_id AS order_request_id, o.menu_id,
       (epoch_us(o.requested_at) - epoch_us(r.requested_at)) // 1000000 AS seconds_to_order
FROM (SELECT DISTINCT * FROM requests WHERE kind = 'recommend' AND user_id IS NOT NULL) r
LEFT JOIN $order_requests o
    ON o.user_id = r.user_id AND o.requested_at BETWEEN r.requested_at AND r.requested_at + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY o.requested_at, o.request_id) = 1
