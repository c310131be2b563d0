SELECT order_name, product_id, invoice_id, quantity, outcome,
    if(outcome = 'created', order_line_id, NULL) AS order_line_id,
    if(outcome = 'created', line_price, NULL) AS price_unit,
    if(outcome = 'created', '03|' || cfdi_uuid, NULL) AS fiscal_origin
FROM ${partial_payment_refunds}
JOIN ${globally_billed_refunds} USING (order_name)
JOIN ${order_products} USING (order_id, product_id)
WHERE feed = 'payments' AND abs(invoice_total - order_total) > 1
