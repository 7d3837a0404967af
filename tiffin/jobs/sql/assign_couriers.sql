SELECT request_id, delivery_date, courier_id, if(courier_id IS NULL, 'NO_COURIER', NULL) AS reject_code
FROM (
    SELECT request_id, delivery_date,
           row_number() OVER (PARTITION BY delivery_date ORDER BY requested_at, request_id) AS k
    FROM $quote_orders JOIN $order_requests USING (request_id) WHERE reject_code IS NULL
)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY delivery_date ORDER BY courier_id) AS k FROM $free_couriers)
    USING (delivery_date, k)
