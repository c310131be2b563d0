SELECT id AS move_id, name, invoice_date, if(listed, 1, invoice_payment_term_id) AS payment_term_id,
    listed AND invoice_payment_term_id IS DISTINCT FROM 1 AS changed
FROM (
    SELECT *, EXISTS (FROM work_lists WHERE list_name = 'payment_term' AND move_id = id) AS listed
    FROM moves
)
