SELECT request_id, schedule_id, reject_code, if(reject_code IS NULL, trips, 0) AS rows_updated
FROM (
    SELECT *, CASE
        WHEN trips IS NULL THEN 'SCHEDULE_NOT_FOUND'
        WHEN early THEN 'FUTURE_DELIVERY'
        WHEN done OR row_number() OVER (PARTITION BY schedule_id, early ORDER BY requested_at, request_id) > 1
            THEN 'ALREADY_CONFIRMED'
    END AS reject_code
    FROM $confirmation_facts
)
