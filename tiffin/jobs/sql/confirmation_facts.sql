-- The distinct confirmations, with what the tables say about their schedules.
SELECT request_id, requested_at, schedule_id, trips, delivery_date > requested_at::DATE AS early, done
FROM (SELECT DISTINCT * FROM requests WHERE kind = 'confirm')
LEFT JOIN (
    SELECT schedule_id, delivery_date, count(*) AS trips, max(lower(status)) = 'selesai / diterima' AS done
    FROM schedules JOIN deliveries USING (schedule_id) GROUP BY ALL
) USING (schedule_id)
