SELECT month_start, staff_id AS courier_id, count(delivery_id) AS trips, count(DISTINCT delivery_date) AS active_days,
       count(*) FILTER (t.delivered) AS delivered, count(*) FILTER (t.in_transit) AS in_transit,
       rank() OVER (PARTITION BY month_start ORDER BY count(delivery_id) DESC) AS load_rank
FROM (SELECT DISTINCT date_trunc('month', delivery_date)::DATE AS month_start FROM schedules)
CROSS JOIN (FROM staff WHERE staff_role = 'courier')
LEFT JOIN $trips t ON t.courier_id = staff_id AND date_trunc('month', delivery_date) = month_start
GROUP BY month_start, staff_id
