-- Fully refunded, individually billed orders of both feeds, with each invoice to reverse.
SELECT r.*,
    CASE WHEN has_note THEN 'already_credited'
        WHEN i.id IS NULL THEN 'not_posted'
        ELSE 'created'
    END AS outcome,
    i.id AS invoice_id, i.partner_id, i.journal_id, i.team_id, i.amount_total,
    '03|' || i.cfdi_uuid AS fiscal_origin
FROM ${refunded_orders} r
LEFT JOIN (FROM moves WHERE move_type = 'out_invoice' AND state = 'posted') i
    ON i.invoice_origin = if(has_note, NULL, order_name)
WHERE NOT has_rinv AND EXISTS (
    FROM moves m
    WHERE m.invoice_origin = order_name
        AND (abs(m.amount_total - gross) < 1 OR abs(m.amount_total - net) < 1)
)
