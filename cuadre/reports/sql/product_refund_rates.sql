WITH rates AS (
    SELECT product_id, category, count(DISTINCT o.id) AS order_count,
        count(DISTINCT o.id) FILTER (refunded) AS refunded_orders,
        refunded_orders / order_count AS refund_rate
    FROM ${ever_refunded} o
    JOIN order_lines ON order_id = o.id
    JOIN products p ON p.id = product_id
    WHERE state IN ('sale', 'done') AND product_id <> 1
    GROUP BY product_id, category
)
SELECT *, (row_number() OVER (
    PARTITION BY category ORDER BY refund_rate DESC, order_count DESC, product_id
))::INTEGER AS position
FROM rates
