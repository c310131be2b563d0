SELECT o.name AS order_name, m.id AS invoice_id, m.name AS invoice_name, count(*) AS payment_count,
    sum(p.refunded_amt)::DECIMAL(18, 2) AS refunded_amt
FROM ${order_invoice_ids} o
JOIN moves m ON m.id = o.ids[1]
JOIN payments p ON p.order_id = o.channel_order_id
WHERE p.refunded_amt > 0 AND upper(m.partner_name) = 'PÚBLICO EN GENERAL'
    AND upper(m.cfdi_uuid) IN (SELECT upper(uuid) FROM fiscal_docs)
    AND NOT EXISTS (FROM moves r WHERE r.invoice_origin = o.name AND r.name ILIKE '%rinv%')
GROUP BY ALL
