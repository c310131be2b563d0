SELECT order_id, o.name, state, product_id, product_name, product_uom_qty, qty_delivered,
    qty_invoiced, price_unit, price_subtotal, partner_id, partner_name, date_order,
    l.id AS order_line, TIMESTAMP '2024-03-01' AS date_modified,
    product_uom_qty AS new_qty_delivered
FROM sale_orders o
JOIN order_lines l ON l.order_id = o.id
WHERE o.name IN (SELECT so_name FROM work_lists WHERE list_name = 'sync_delivered')
