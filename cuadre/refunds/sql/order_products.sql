-- Each order's products. The unit price is divided in integers, so that it is rounded only once.
WITH sums AS (
    SELECT order_id, product_id, sum(product_qty) AS ordered, sum(price_total) AS price_total,
        first(id ORDER BY sequence, id) AS order_line_id,
        first(price_unit ORDER BY sequence, id) AS line_price,
        count(*) OVER (PARTITION BY order_id) AS product_count
    FROM order_lines
    WHERE product_id <> 1
    GROUP BY order_id, product_id
), scaled AS (
    SELECT *, (price_total * 1000000)::HUGEINT AS a, nullif(ordered * 10000, 0)::HUGEINT AS b
    FROM sums
)
SELECT * EXCLUDE (a, b),
    (sign(a * b) * ((2 * abs(a) + abs(b)) // (2 * abs(b))) * 0.01)::DECIMAL(18, 2) AS unit_price
FROM scaled
