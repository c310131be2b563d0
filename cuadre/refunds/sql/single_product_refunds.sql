-- Partial settlement refunds of single-product orders that come to 1 to 20 whole units:
-- the quotient rounds to n.00 exactly when it is from n - 0.005 up to, but not, n + 0.005.
SELECT r.order_id, p.product_id, p.line_price, n::INTEGER AS quantity
FROM ${refunded_orders} r
JOIN ${order_products} p USING (order_id), generate_series(1, 20) AS units(n)
WHERE feed = 'settlements' AND order_total - gross > 1 AND product_count = 1
    AND gross * ordered * sign(price_total) >= (n - 0.005) * abs(price_total)
    AND gross * ordered * sign(price_total) < (n + 0.005) * abs(price_total)
