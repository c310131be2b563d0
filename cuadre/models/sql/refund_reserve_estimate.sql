WITH pairs AS (
    SELECT strftime(date_order, '%Y%m')::INTEGER AS ym, refunded_amt,
        date_diff('month', date_order, TIMESTAMP '2024-01-01')::INTEGER AS age,
        date_diff('month', date_order, payment_date_last_modified) AS lag
    FROM sale_orders
    JOIN payments ON order_id = channel_order_id
    WHERE refunded_amt > 0 AND payment_date_last_modified < '2024-02-01' AND lag >= 0
), steps AS (
    SELECT k,
        coalesce(sum(refunded_amt) FILTER (lag <= k + 1) / sum(refunded_amt) FILTER (lag <= k), 1)
            AS growth
    FROM (SELECT *, unnest(range(age)) AS k FROM pairs)
    GROUP BY k
), months AS (
    SELECT ym, age, sum(refunded_amt)::DECIMAL(18, 2) AS refunded,
        (SELECT coalesce(product(growth), 1) FROM steps WHERE k >= age) AS factor
    FROM pairs
    GROUP BY ym, age
)
SELECT *, refunded * factor AS projected FROM months
