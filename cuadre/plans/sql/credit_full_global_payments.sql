SELECT order_name, invoice_id, outcome, amount_untaxed
FROM ${whole_order_credits}
WHERE feed = 'payments'
