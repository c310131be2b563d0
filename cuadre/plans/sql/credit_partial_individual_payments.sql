WITH billed AS (
    SELECT r.order_id, r.order_name, r.has_note, m.id AS invoice_id, m.cfdi_uuid
    FROM ${refunded_orders} r
    JOIN moves m ON m.invoice_origin = r.order_name
    WHERE feed = 'payments' AND abs(m.amount_total - order_total) < 1
        AND upper(m.partner_name) <> 'PÚBLICO EN GENERAL'
    QUALIFY row_number() OVER (PARTITION BY r.order_id ORDER BY m.id) = 1
)
SELECT order_name, product_id, invoice_id, quantity,
    if(has_note, 'already_credited', 'created') AS outcome,
    if(has_note, NULL, order_line_id) AS order_line_id,
    CASE WHEN NOT has_note
        THEN ((refunded_amt * 20000)::HUGEINT + 116 * quantity) // (232 * quantity) * 0.01
    END::DECIMAL(18, 2) AS price_unit,
    if(has_note, NULL, '03|' || cfdi_uuid) AS fiscal_origin
FROM ${partial_payment_refunds}
JOIN billed USING (order_name)
JOIN ${order_products} USING (order_id, product_id)
