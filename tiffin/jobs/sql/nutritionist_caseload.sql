SELECT nutritionist_id, date_trunc('week', delivery_date)::DATE AS week_start, count(DISTINCT user_id) AS clients,
       count(*) AS client_days, count(*) FILTER (status = 'DEFICIT') AS deficit_days,
       count(*) FILTER (status = 'ON_TARGET') AS on_target_days, count(*) FILTER (status = 'SURPLUS') AS surplus_days,
       median(gap_kcal)::DOUBLE AS median_gap_kcal
FROM $fulfilment_calendar JOIN targets USING (user_id) GROUP BY ALL
