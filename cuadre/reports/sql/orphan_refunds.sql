SELECT 'payments' AS feed, order_id, count(*) AS row_count,
    sum(refunded_amt)::DECIMAL(18, 2) AS refunded,
    CASE WHEN order_id NOT IN (SELECT order_id FROM market_orders) THEN 'no_market_order'
        WHEN order_id NOT IN (SELECT order_id FROM market_orders WHERE pack_id IS NOT NULL)
            THEN 'null_pack'
        ELSE 'no_sale_order'
    END AS reason
FROM payments
WHERE refunded_amt > 0 AND order_id NOT IN (
    SELECT order_id
    FROM market_orders
    WHERE (pack_id = 'None' AND order_id IN (SELECT channel_order_id FROM sale_orders))
        OR (pack_id <> 'None' AND pack_id IN (SELECT pack_id FROM sale_orders))
)
GROUP BY order_id
UNION ALL
SELECT 'settlements', order_id, count(*), sum(refund)::DECIMAL(18, 2), 'no_sale_order'
FROM ${settlement_rows}
WHERE refund > 0 AND order_id IS NOT NULL
    AND NOT EXISTS (FROM sale_orders WHERE channel_order_id = order_id)
GROUP BY order_id
