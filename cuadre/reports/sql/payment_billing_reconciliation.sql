WITH owned AS (
    SELECT p.*, coalesce(
        (SELECT min(id) FROM sale_orders WHERE channel_order_id = p.order_id),
        (
            SELECT min(id) FROM sale_orders JOIN market_orders m USING (pack_id)
            WHERE m.order_id = p.order_id AND pack_id <> 'None'
        )
    ) AS id
    FROM (SELECT DISTINCT * FROM payments WHERE pay_status IS DISTINCT FROM 'rejected') p
), collected AS (
    SELECT id, coalesce(sum(paid_amt), 0)::DECIMAL(18, 2) AS paid,
        coalesce(sum(shipping_amt), 0)::DECIMAL(18, 2) AS shipping,
        coalesce(sum(refunded_amt), 0)::DECIMAL(18, 2) AS refunded
    FROM owned
    GROUP BY id
), billing_lines AS (
    SELECT coalesce(owner.id, named.id) AS id, move_id, l.tax_ids[1] = 1 AS taxed,
        round(quantity::DECIMAL(38, 4) * l.price_unit * (100 - l.discount) * 0.01, 2) AS net
    FROM move_lines l
    JOIN moves m ON m.id = move_id
    LEFT JOIN order_lines ol ON ol.id = sale_line_ids[1]
    LEFT JOIN sale_orders owner ON owner.id = ol.order_id
    LEFT JOIN sale_orders named ON named.name = m.invoice_origin
    WHERE on_document AND move_type = 'out_invoice' AND m.state = 'posted'
), billed AS (
    SELECT id, sum(net + if(taxed, round(net * 0.16, 2), 0)) AS gross,
        count(DISTINCT move_id) AS move_count
    FROM billing_lines
    GROUP BY id
)
SELECT name AS order_name, paid, shipping, refunded, coalesce(gross, 0)::DECIMAL(18, 2) AS invoiced,
    coalesce(move_count, 0) AS invoices,
    CASE WHEN invoices = 0 THEN 'not_invoiced'
        WHEN abs(invoiced - paid) < 1 OR abs(invoiced - (paid - shipping)) < 1 THEN 'matched'
        WHEN invoiced > paid THEN 'overbilled'
        ELSE 'underbilled'
    END AS status
FROM collected
JOIN sale_orders USING (id)
LEFT JOIN billed USING (id)
