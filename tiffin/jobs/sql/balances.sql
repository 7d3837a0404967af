-- Stock rows with their balance in grams or pieces.
SELECT *, CASE WHEN unit = 'kg' THEN quantity * 1000 + loose_grams ELSE quantity END AS balance FROM stock
