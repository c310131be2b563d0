SELECT o.name AS order_name, list(m.id ORDER BY m.id) AS note_ids,
    sum(m.amount_total)::DECIMAL(18, 2) AS credited,
    (credited - o.amount_total)::DECIMAL(18, 2) AS excess,
    CASE WHEN count(*) = 1 THEN 'over_credited'
        WHEN excess > 1 THEN 'both'
        ELSE 'several_notes'
    END AS finding
FROM sale_orders o
JOIN moves m ON m.invoice_origin = o.name AND m.move_type = 'out_refund' AND m.state <> 'cancel'
GROUP BY o.name, o.amount_total
HAVING count(*) > 1 OR excess > 1
