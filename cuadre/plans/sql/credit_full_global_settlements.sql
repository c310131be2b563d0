SELECT order_name, invoice_id, gross AS refund, outcome,
    if(outcome = 'created', 'Reversión de: ' || invoice_name, NULL) AS ref,
    if(outcome = 'created', '03|' || cfdi_uuid, NULL) AS fiscal_origin,
    amount_untaxed
FROM ${whole_order_credits}
WHERE feed = 'settlements'
