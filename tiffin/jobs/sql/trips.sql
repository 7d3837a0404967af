-- Deliveries with their schedules.
SELECT d.delivery_id, d.schedule_id, d.courier_id, s.order_id, s.user_id, s.menu_id, s.delivery_date,
       lower(d.status) = 'sedang diantar' AS in_transit, lower(d.status) = 'selesai / diterima' AS delivered
FROM deliveries d JOIN schedules s USING (schedule_id)
