SELECT request_id, count(allergy_id) AS clashes, if(count(allergy_id) > 0, 'ALLERGEN', NULL) AS reject_code
FROM $order_requests LEFT JOIN $clashes USING (user_id, menu_id) GROUP BY request_id
