-- Refunded orders without a reversal whose first move is billed to the generic customer.
SELECT r.*, i.id AS invoice_id, i.name AS invoice_name, i.amount_total AS invoice_total,
    i.cfdi_uuid, i.usage, i.payment_method_id,
    CASE WHEN n.invoice_id IS NULL THEN 'not_in_invoice'
        WHEN has_note THEN 'already_credited'
        ELSE 'created'
    END AS outcome
FROM ${refunded_orders} r
JOIN moves i ON i.id = r.first_invoice_id
LEFT JOIN (SELECT DISTINCT * FROM ${named_orders}) n
    ON n.invoice_id = i.id AND n.order_name = r.order_name
WHERE NOT has_rinv AND upper(i.partner_name) = 'PÚBLICO EN GENERAL'
