-- Fully refunded, globally billed orders of both feeds, with the untaxed amount of their note.
SELECT r.*,
    CASE WHEN outcome = 'created' THEN (
        SELECT coalesce(sum(round(product_uom_qty::DECIMAL(38, 4) * price_unit, 2)), 0)
        FROM order_lines l
        WHERE l.order_id = r.order_id
    ) END::DECIMAL(18, 2) AS amount_untaxed
FROM ${globally_billed_refunds} r
WHERE (abs(order_total - gross) < 1 OR abs(order_total - net) < 1)
    AND abs(invoice_total - gross) > 1 AND abs(invoice_total - net) > 1
