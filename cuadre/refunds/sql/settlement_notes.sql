-- The notes that the four settlement rules draft when they run in turn, with their totals.
WITH notes AS (
    FROM (
        SELECT 3 AS rule, * FROM ${credit_full_individual_settlements}
        UNION ALL BY NAME SELECT 4 AS rule, * FROM ${credit_full_global_settlements}
        UNION ALL BY NAME SELECT 7 AS rule, * FROM ${credit_partial_individual_settlements}
        UNION ALL BY NAME SELECT 8 AS rule, * FROM ${credit_partial_global_settlements}
    )
    WHERE outcome = 'created'
    QUALIFY rule = min(rule) OVER (PARTITION BY order_name)
), nets AS (
    SELECT order_name, invoice_id, tax_ids[1] = 1 AS taxed,
        round(l.quantity::DECIMAL(38, 4) * l.price_unit * (100 - discount) * 0.01, 2) AS net
    FROM notes
    JOIN move_lines l ON l.move_id = invoice_id
    WHERE rule = 3 AND on_document
    UNION ALL
    SELECT n.order_name, invoice_id, tax_ids[1] = 1,
        round(coalesce(n.quantity, product_uom_qty)::DECIMAL(38, 4) * l.price_unit, 2)
    FROM notes n
    JOIN sale_orders o ON o.name = n.order_name
    JOIN order_lines l ON l.order_id = o.id
    WHERE rule = 4 OR l.product_id = n.product_id
    QUALIFY rule = 4 OR row_number() OVER (PARTITION BY o.id ORDER BY sequence, l.id) = 1
)
SELECT order_name, invoice_id, rule, refund,
    coalesce(sum(net + if(taxed, round(net * 0.16, 2), 0)), 0)::DECIMAL(18, 2) AS amount_total
FROM notes
LEFT JOIN nets USING (order_name, invoice_id)
GROUP BY ALL
