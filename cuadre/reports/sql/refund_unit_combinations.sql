WITH options AS (
    SELECT order_name, gross, product_id, n::INTEGER AS units, n * unit_price AS value
    FROM ${refunded_orders}
    JOIN ${order_products} USING (order_id), generate_series(1, 20) AS units(n)
    WHERE feed = 'settlements' AND order_total - gross > 1 AND product_count > 1 AND n <= ordered
), choices AS (
    SELECT order_name, a.product_id AS product_a, a.units AS units_a, b.product_id AS product_b,
        b.units AS units_b, a.gross - a.value - b.value AS gap
    FROM options a
    JOIN options b USING (order_name)
    WHERE a.product_id < b.product_id
    UNION ALL
    SELECT order_name, product_id, units, NULL, 0, gross - value FROM options
)
SELECT * REPLACE (gap::DECIMAL(18, 2) AS gap), count(*) OVER (PARTITION BY order_name) AS choices
FROM choices
WHERE abs(gap) < 1
