SELECT DISTINCT move_id,
    CASE WHEN id IS NULL THEN 'invoice_missing'
        WHEN state <> 'draft' THEN 'not_draft'
        ELSE 'redated'
    END AS outcome,
    team_name, edi_state, invoice_date AS old_date,
    if(state = 'draft', DATE '2024-03-01', invoice_date) AS new_date,
    if(state = 'draft', 1, invoice_payment_term_id) AS new_term
FROM work_lists
LEFT JOIN moves ON id = move_id
WHERE list_name = 'redate' AND move_id IS NOT NULL
