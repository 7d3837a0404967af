SELECT request_id, q.delivery_date, total_price, coalesce(
    q.reject_code, c.reject_code, e.reject_code, a.reject_code, s.reject_code,
    CASE WHEN subscribed IS NULL THEN 'MISSING_PARENT'
         WHEN q.delivery_date NOT IN (SELECT delivery_date FROM $free_couriers) THEN 'NO_COURIER' END
) AS reject_code
FROM $quote_orders q
LEFT JOIN $check_calorie_cap c USING (request_id)
LEFT JOIN $check_eligibility e USING (request_id)
LEFT JOIN $check_allergens a USING (request_id)
LEFT JOIN $check_stock s USING (request_id)
