WITH refunds AS (
    SELECT order_name, sum(r.gross)::DECIMAL(18, 2) AS gross,
        sum(coalesce(r.net, r.gross))::DECIMAL(18, 2) AS net
    FROM ${refunded_orders} r
    GROUP BY order_name
)
SELECT order_name, gross, net, count(*) AS note_count,
    sum(amount_total)::DECIMAL(18, 2) AS credited,
    (gross - credited)::DECIMAL(18, 2) AS uncredited
FROM refunds
JOIN moves ON invoice_origin = order_name AND move_type = 'out_refund' AND state <> 'cancel'
GROUP BY order_name, gross, net
HAVING abs(credited - gross) >= 1 AND abs(credited - net) >= 1
