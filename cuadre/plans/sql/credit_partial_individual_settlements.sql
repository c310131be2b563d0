SELECT order_name, min(m.id) AS invoice_id, product_id, gross AS refund, quantity,
    if(has_note, 'already_credited', 'created') AS outcome,
    if(has_note, NULL, line_price) AS price_unit
FROM ${single_product_refunds}
JOIN ${refunded_orders} USING (order_id)
JOIN moves m ON m.invoice_origin = order_name
WHERE feed = 'settlements' AND NOT has_rinv AND abs(m.amount_total - order_total) < 1
GROUP BY ALL
