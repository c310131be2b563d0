-- Every order, and whether either feed has refunded anything on it at any time.
WITH paid_back AS (SELECT order_id FROM payments WHERE refunded_amt > 0)
SELECT *,
    coalesce(
        channel_order_id IN (FROM paid_back)
        OR channel_order_id IN (SELECT order_id FROM settlements WHERE fees > total)
        OR nullif(pack_id, 'None') IN (SELECT pack_id FROM market_orders NATURAL JOIN paid_back),
        false
    ) AS refunded
FROM sale_orders
