WITH billed AS (
    SELECT unnest(list_distinct(sale_line_ids)) AS line_id, move_id, move_type, quantity
    FROM move_lines
    JOIN moves m ON m.id = move_id
    WHERE on_document AND state = 'posted'
), balances AS (
    SELECT id AS order_line_id, order_id, product_uom_qty, qty_delivered,
        coalesce(sum(quantity) FILTER (move_type = 'out_invoice'), 0)::DECIMAL(18, 4) AS invoiced,
        coalesce(sum(quantity) FILTER (move_type = 'out_refund'), 0)::DECIMAL(18, 4) AS credited,
        count(DISTINCT move_id) FILTER (move_type = 'out_invoice') AS invoice_count
    FROM order_lines
    LEFT JOIN billed ON line_id = id
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    CASE WHEN invoiced - credited > greatest(product_uom_qty, qty_delivered) THEN 'overbilled'
        WHEN invoiced < qty_delivered THEN 'underbilled'
    END AS finding
FROM balances
WHERE finding IS NOT NULL
