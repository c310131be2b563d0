SELECT order_name, feed, gross, order_total AS amount_total,
    CASE WHEN invoice_count < 1 THEN 'not_invoiced'
        WHEN abs(gross - order_total) < 1 OR abs(net - order_total) < 1 THEN 'invoice_mismatch'
        WHEN abs(gross - order_total) = 1 OR abs(net - order_total) = 1 THEN 'borderline'
        WHEN gross > order_total THEN 'over_refunded'
        ELSE 'unexplained_partial'
    END AS reason
FROM ${refunded_orders}
ANTI JOIN ${credit_note_run} USING (order_name)
WHERE NOT has_rinv AND NOT has_note
