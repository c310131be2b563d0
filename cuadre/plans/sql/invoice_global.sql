WITH listed AS (
    SELECT so_name, min(row_no) AS row_no
    FROM work_lists
    WHERE list_name = 'global_invoice' AND so_name IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT so_name, row_no, o.id AS order_id,
        CASE WHEN o.id IS NULL THEN 'order_missing'
            WHEN state <> 'done' THEN 'wrong_state'
            WHEN invoice_count > 0 THEN 'already_invoiced'
            WHEN o.id NOT IN (SELECT order_id FROM order_lines) THEN 'no_lines'
            ELSE 'billed'
        END AS outcome
    FROM listed
    LEFT JOIN sale_orders o ON o.name = so_name
), billed AS (
    SELECT *, row_number() OVER (ORDER BY row_no) AS order_position
    FROM judged
    WHERE outcome = 'billed'
)
SELECT so_name AS order_name, outcome, order_position, id AS order_line_id, product_id,
    qty_delivered AS quantity, price_unit, discount, tax_ids[1] AS tax_id,
    round(qty_delivered::DECIMAL(38, 4) * price_unit * (100 - discount) * 0.01, 2)::DECIMAL(18, 2)
        AS amount_untaxed
FROM billed
JOIN order_lines USING (order_id)
UNION ALL BY NAME
SELECT so_name AS order_name, outcome FROM judged WHERE outcome <> 'billed'
