WITH documents AS (
    SELECT *, move_type = 'out_invoice' AS is_invoice,
        upper(partner_name) = 'PÚBLICO EN GENERAL' AS is_generic
    FROM moves
    WHERE move_type IN ('out_invoice', 'out_refund') AND state = 'posted'
        AND invoice_date IS NOT NULL
)
SELECT strftime(invoice_date, '%Y%m')::INTEGER AS ym, team_id,
    [
        'enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'septiembre',
        'octubre', 'noviembre', 'diciembre'
    ][month(invoice_date)] AS month_name,
    count(*) FILTER (is_invoice) AS invoices, count(*) FILTER (NOT is_invoice) AS credit_notes,
    sum(if(is_invoice, amount_total, 0))::DECIMAL(18, 2) AS invoiced,
    sum(if(is_invoice AND is_generic, amount_total, 0))::DECIMAL(18, 2) AS generic_invoiced,
    sum(if(is_invoice, 0, amount_total))::DECIMAL(18, 2) AS credited,
    sum(if(is_invoice, amount_untaxed, -amount_untaxed))::DECIMAL(18, 2) AS net_untaxed,
    (invoiced - credited - net_untaxed)::DECIMAL(18, 2) AS net_tax
FROM documents
GROUP BY 1, 2, 3
