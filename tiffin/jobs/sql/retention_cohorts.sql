WITH taken AS (
    SELECT user_id, total_price, date_trunc('week', ordered_at)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM meal_orders WHERE portions >= 1
), grid AS (
    SELECT cohort_week, cohort_size,
           unnest(range(((SELECT max(week) FROM taken) - cohort_week) // 7 + 1)) AS weeks_since
    FROM (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM taken GROUP BY ALL)
)
SELECT g.cohort_week, weeks_since, cohort_size, count(DISTINCT user_id) AS active_users,
       coalesce(sum(total_price), 0)::BIGINT AS revenue, active_users / cohort_size AS retention
FROM grid g LEFT JOIN taken t ON t.cohort_week = g.cohort_week AND t.week - t.cohort_week = 7 * weeks_since
GROUP BY 1, 2, 3
