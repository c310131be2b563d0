SELECT 'order_total' AS check_name, count(*) AS checked, count(*) FILTER (
    amount_total <> (SELECT coalesce(sum(price_total), 0) FROM order_lines WHERE order_id = o.id)
) AS failed
FROM sale_orders o
UNION ALL
SELECT 'order_invoices', count(*), count(*) FILTER (invoice_count <> len(ids))
FROM ${order_invoice_ids}
UNION ALL
SELECT 'order_twice', count(*), count(*) FILTER (copies > 1)
FROM (
    SELECT count(channel_order_id) OVER (PARTITION BY channel_order_id) AS copies FROM sale_orders
)
UNION ALL
SELECT 'line_sku', count(*), count(*) FILTER (product_id IS NOT NULL AND default_code IS NULL)
FROM order_lines
LEFT JOIN products p ON p.id = product_id
UNION ALL
SELECT 'move_balance', count(*),
    count(*) FILTER ((SELECT sum(balance) FROM move_lines WHERE move_id = m.id) <> 0)
FROM moves m
UNION ALL
SELECT 'payment_order', count(*),
    count(*) FILTER (order_id NOT IN (SELECT order_id FROM market_orders))
FROM payments
UNION ALL
SELECT 'market_pack', count(*), count(*) FILTER (pack_id IS NULL) FROM market_orders
UNION ALL
SELECT 'market_twice', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY order_id) AS copies FROM market_orders)
UNION ALL
SELECT 'fiscal_twice', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY upper(uuid)) AS copies FROM fiscal_docs)
UNION ALL
SELECT 'xref_order', count(*), count(*) FILTER (order_name NOT IN (SELECT name FROM sale_orders))
FROM order_xref
