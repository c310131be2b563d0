WITH judged AS (
    SELECT * REPLACE (
        CASE WHEN outcome = 'not_in_invoice' THEN outcome
            WHEN EXISTS (FROM moves WHERE invoice_origin = order_name AND move_type = 'out_refund')
                THEN 'already_credited'
            ELSE 'created'
        END AS outcome
    )
    FROM ${whole_order_credits}
    WHERE feed = 'settlements'
        OR NOT EXISTS (FROM work_lists WHERE list_name = 'refund_deny' AND so_name = order_name)
), ordered AS (
    SELECT * REPLACE (
        CASE WHEN feed = 'settlements' AND order_name IN (
            SELECT order_name FROM judged WHERE feed = 'payments' AND outcome = 'created'
        ) THEN 'already_credited' ELSE outcome END AS outcome
    )
    FROM judged
)
SELECT feed, order_name, invoice_id, outcome,
    if(outcome = 'created', if(feed = 'payments', 'G02', usage), NULL) AS usage,
    if(outcome = 'created' AND feed = 'payments', '01|' || cfdi_uuid, NULL) AS fiscal_origin,
    if(outcome = 'created' AND feed = 'payments', payment_method_id, NULL) AS payment_method_id,
    if(outcome = 'created' AND feed = 'payments', order_team_id, NULL) AS team_id
FROM ordered
