SELECT o.id AS order_id, o.name AS order_name, count(*) AS undelivered_lines,
    sum(product_uom_qty)::DECIMAL(18, 4) AS undelivered_qty
FROM sale_orders o
JOIN order_lines l ON l.order_id = o.id
WHERE state = 'done' AND create_date::DATE BETWEEN '2023-01-01' AND '2024-01-31'
    AND product_id <> 1 AND product_uom_qty > 0 AND qty_delivered = 0
    AND o.id NOT IN (
        SELECT id
        FROM (SELECT id, unnest(pickings) AS p FROM sale_orders)
        WHERE p.state <> 'done' OR (p.state = 'done' AND p.name ILIKE '%/RET/%')
    )
GROUP BY o.id, o.name
