SELECT order_name, gross AS refund, refund_date, outcome, invoice_id, partner_id, journal_id,
    team_id, amount_total, fiscal_origin
FROM ${invoice_reversals}
WHERE feed = 'settlements'
