WITH issued AS (
    SELECT upper(uuid) AS uuid, min(issued_at)::DATE AS fiscal_date FROM fiscal_docs GROUP BY 1
)
SELECT m.id AS move_id, invoice_date, fiscal_date,
    (invoice_date - fiscal_date)::INTEGER AS days_off,
    date_trunc('month', invoice_date) <> date_trunc('month', fiscal_date) AS other_month,
    (
        SELECT count(*)
        FROM move_lines l
        WHERE l.move_id = m.id AND l.date <> fiscal_date
            AND split_part(coalesce(account_name, ''), ' ', 1) NOT IN ('107.05.01', '501-001-001')
    ) AS lines_to_move
FROM moves m
JOIN issued ON uuid = upper(cfdi_uuid)
WHERE move_type = 'out_invoice' AND state = 'posted' AND invoice_date <> fiscal_date
