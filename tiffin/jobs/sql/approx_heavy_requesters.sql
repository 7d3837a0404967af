SELECT kind, user_id, count(DISTINCT request_id) AS request_count,
       (sum(request_count) OVER (PARTITION BY kind))::BIGINT AS kind_total
FROM requests WHERE user_id IS NOT NULL
GROUP BY kind, user_id QUALIFY 100 * request_count >= kind_total
