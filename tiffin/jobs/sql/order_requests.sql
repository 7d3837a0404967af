-- The distinct order requests.
SELECT DISTINCT * FROM requests WHERE kind = 'order'
