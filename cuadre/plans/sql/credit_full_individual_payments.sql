SELECT order_name, outcome, invoice_id, amount_total, fiscal_origin
FROM ${invoice_reversals}
WHERE feed = 'payments'
