WITH waiting AS (
    SELECT order_id, ordered_at, ordered_at::DATE + (strftime(ordered_at, '%H:%M:%S') > CASE lower(slot)
               WHEN 'pagi' THEN '06:00:00' WHEN 'siang' THEN '10:00:00' WHEN 'malam' THEN '15:00:00'
           END)::INT AS delivery_date,
           row_number() OVER (PARTITION BY delivery_date ORDER BY ordered_at, order_id) AS k
    FROM meal_orders ANTI JOIN schedules USING (order_id)
), free AS (
    SELECT delivery_date, staff_id AS courier_id
    FROM (SELECT DISTINCT delivery_date FROM waiting), staff WHERE staff_role = 'courier'
    EXCEPT SELECT delivery_date, courier_id FROM $trips WHERE in_transit
), assigned AS (
    SELECT *, if(courier_id IS NULL, NULL, count(courier_id) OVER (ORDER BY ordered_at, order_id)) AS number
    FROM waiting
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY delivery_date ORDER BY courier_id) AS k FROM free)
        USING (delivery_date, k)
)
SELECT order_id, delivery_date, courier_id,
       number + (SELECT coalesce(max(schedule_id), 0) FROM schedules) AS schedule_id,
       number + (SELECT coalesce(max(delivery_id), 0) FROM deliveries) AS delivery_id,
       CASE WHEN delivery_date IS NULL THEN 'INVALID_SLOT' WHEN courier_id IS NULL THEN 'NO_COURIER' END AS reject_code
FROM assigned
