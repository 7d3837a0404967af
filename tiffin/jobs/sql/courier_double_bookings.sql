SELECT courier_id, delivery_date, count(*) AS open_deliveries, count(DISTINCT schedule_id) AS open_schedules,
       min(delivery_id) AS first_delivery_id, max(delivery_id) AS last_delivery_id
FROM $trips WHERE in_transit GROUP BY ALL HAVING count(*) >= 2
