SELECT delivery_date, courier_id
FROM (SELECT DISTINCT delivery_date FROM $quote_orders WHERE reject_code IS NULL)
CROSS JOIN (SELECT staff_id AS courier_id FROM staff WHERE staff_role = 'courier')
EXCEPT SELECT delivery_date, courier_id FROM $trips WHERE in_transit
