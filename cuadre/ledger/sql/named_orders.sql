-- One row for each time that a move's origin list names an order.
SELECT invoice_id, trim(piece, ' ') AS order_name
FROM (SELECT id AS invoice_id, unnest(string_split(invoice_origin, ',')) AS piece FROM moves)
WHERE trim(piece, ' ') <> ''
