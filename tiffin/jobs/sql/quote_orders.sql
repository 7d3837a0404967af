WITH checked AS (
    SELECT *, CASE lower(slot) WHEN 'pagi' THEN '06:00:00' WHEN 'siang' THEN '10:00:00'
                               WHEN 'malam' THEN '15:00:00' END AS cut_off,
           CASE WHEN coalesce(portions, 0) < 1 THEN 'INVALID_PORTIONS' WHEN cut_off IS NULL THEN 'INVALID_SLOT'
                WHEN price IS NULL THEN 'MENU_NOT_FOUND' END AS reject_code
    FROM $order_requests LEFT JOIN menus USING (menu_id)
)
SELECT request_id,
       if(reject_code IS NULL, requested_at::DATE + (strftime(requested_at, '%H:%M:%S') > cut_off)::INT,
           NULL) AS delivery_date,
       if(reject_code IS NULL, price * portions, NULL) AS total_price,
       if(reject_code IS NULL, kcal * portions, NULL) AS order_kcal, reject_code
FROM checked
