WITH days AS (FROM $fulfilment_calendar WHERE status = 'DEFICIT'),
starts AS (
    SELECT user_id, delivery_date AS start_date FROM days EXCEPT SELECT user_id, delivery_date + 1 FROM days
)
SELECT d.user_id, start_date, max(delivery_date) AS end_date, count(*) AS streak_days,
       sum(gap_kcal)::BIGINT AS missing_kcal
FROM days d ASOF JOIN starts s ON d.user_id = s.user_id AND delivery_date >= start_date
GROUP BY ALL HAVING count(*) >= 3
