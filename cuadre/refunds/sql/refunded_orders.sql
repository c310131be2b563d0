-- Every order with its refund in the period, once per feed, and both credit guards.
WITH paid AS (
    SELECT level, refund_key, sum(refunded_amt) AS gross,
        sum(refunded_amt) - sum(shipping_amt) AS net,
        max(payment_date_last_modified)::DATE AS refund_date
    FROM ${refunded_payment_rows}
    WHERE in_period
    GROUP BY ALL
), settled AS (
    SELECT order_id, sum(refund) AS gross, max(refund_date) AS refund_date
    FROM ${settlement_rows}
    WHERE refund > 0 AND refund_date BETWEEN '2023-01-01' AND '2024-01-31'
    GROUP BY ALL
), refunds AS (
    SELECT o.id, 'payments' AS feed, coalesce(own.level, pack.level) AS level,
        coalesce(own.refund_key, pack.refund_key) AS refund_key,
        coalesce(own.gross, pack.gross) AS gross, coalesce(own.net, pack.net) AS net,
        coalesce(own.refund_date, pack.refund_date) AS refund_date
    FROM sale_orders o
    LEFT JOIN paid own ON own.level = 'order' AND own.refund_key = o.channel_order_id
    LEFT JOIN paid pack ON pack.level = 'pack' AND pack.refund_key = o.pack_id
    UNION ALL
    SELECT o.id, 'settlements', 'order', s.order_id, s.gross, s.gross, s.refund_date
    FROM sale_orders o
    JOIN settled s ON s.order_id = o.channel_order_id
)
SELECT o.id AS order_id, o.name AS order_name, o.amount_total AS order_total,
    o.team_id AS order_team_id, o.invoice_count, o.ids[1] AS first_invoice_id,
    feed, level, refund_key, refund_date,
    gross::DECIMAL(18, 2) AS gross, net::DECIMAL(18, 2) AS net,
    EXISTS (FROM moves m WHERE m.invoice_origin = o.name AND m.name ILIKE '%rinv%') AS has_rinv,
    EXISTS (
        FROM moves m
        WHERE m.invoice_origin = o.name AND m.move_type = 'out_refund' AND m.state <> 'cancel'
    ) AS has_note
FROM ${order_invoice_ids} o
JOIN refunds USING (id)
WHERE gross IS NOT NULL
