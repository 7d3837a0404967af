WITH statuses AS (
    SELECT user_id, 0 AS turn, NULL::TIMESTAMP AS valid_from, lower(status) AS status FROM users
    UNION ALL
    SELECT user_id, turn, edited_at, lower(text)
    FROM $valid_edits JOIN $payload_entries USING (edit_id) SEMI JOIN users USING (user_id)
    WHERE table_name = 'users' AND kind = 'update' AND name = 'status'
), periods AS (
    SELECT user_id, row_number() OVER in_turn AS period_no, status, valid_from,
           lead(valid_from) OVER in_turn AS valid_to
    FROM (FROM statuses QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY user_id ORDER BY turn))
    WINDOW in_turn AS (PARTITION BY user_id ORDER BY turn)
)
SELECT *, (
    SELECT count(*) FROM $order_requests r
    WHERE r.user_id = p.user_id AND (requested_at < valid_from OR requested_at >= valid_to) IS NOT TRUE
) AS order_requests
FROM periods p
