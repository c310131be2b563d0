-- The quotient rounds to n.00 exactly when it is from n - 0.005 up to, but not, n + 0.005.
WITH by_sku AS (
    SELECT level, refund_key, sku_id, sum(refunded_amt)::DECIMAL(18, 2) AS refunded_amt
    FROM ${refunded_payment_rows}
    WHERE in_period
    GROUP BY ALL
)
SELECT order_name, product_id, refunded_amt, unit_price, n::INTEGER AS quantity
FROM ${refunded_orders}
JOIN by_sku USING (level, refund_key)
JOIN ${order_products} USING (order_id)
JOIN products ON products.id = product_id AND default_code = sku_id,
    generate_series(1, 20) AS units(n)
WHERE feed = 'payments' AND NOT has_rinv AND order_total - gross > 1 AND order_total - net > 1
    AND refunded_amt >= (n - 0.005) * unit_price AND refunded_amt < (n + 0.005) * unit_price
