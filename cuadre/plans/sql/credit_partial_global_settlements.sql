SELECT order_name, invoice_id, product_id, gross AS refund, quantity, outcome,
    if(outcome = 'created', line_price, NULL) AS price_unit
FROM ${single_product_refunds}
JOIN ${globally_billed_refunds} USING (order_id)
WHERE feed = 'settlements' AND abs(invoice_total - order_total) > 1
