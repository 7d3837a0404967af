WITH RECURSIVE people AS (
    SELECT user_id, age, sex, status, trim(regexp_replace(lower(user_name), '[ \t\r\n]+', ' ', 'g'), ' ') AS name,
           trim(regexp_replace(lower(address), '[ \t\r\n]+', ' ', 'g'), ' ') AS home
    FROM users
), links AS (
    SELECT a.user_id AS one, b.user_id AS other FROM people a JOIN people b USING (home) WHERE home <> ''
    UNION SELECT a.user_id, b.user_id FROM people a JOIN people b USING (name, age, sex) WHERE name <> ''
), reach AS (
    SELECT user_id, user_id AS reached FROM users
    UNION SELECT user_id, other FROM reach JOIN links ON one = reached
)
SELECT user_id, group_id, count(*) OVER household AS group_size,
       count(*) FILTER (lower(status) = 'berlangganan') OVER household AS subscribers
FROM people JOIN (SELECT user_id, min(reached) AS group_id FROM reach GROUP BY ALL) USING (user_id)
WINDOW household AS (PARTITION BY group_id)
