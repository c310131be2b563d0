SELECT o.order_name, l.id AS order_line, qty_delivered, product_uom_qty AS new_qty_delivered,
    if(qty_delivered = product_uom_qty, 'already_delivered', 'delivered') AS outcome
FROM ${undelivered_done_orders} o
JOIN order_lines l USING (order_id)
