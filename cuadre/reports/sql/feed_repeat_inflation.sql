WITH refunds AS (FROM payments WHERE refunded_amt > 0),
market AS (FROM market_orders WHERE pack_id IS NOT NULL)
SELECT order_id, payment_rows, distinct_payments, market_rows,
    clean::DECIMAL(18, 2) AS clean_refund,
    joined::DECIMAL(18, 2) AS joined_refund, (joined - clean)::DECIMAL(18, 2) AS inflation
FROM (SELECT order_id, count(*) AS payment_rows FROM refunds GROUP BY ALL)
JOIN (SELECT order_id, count(*) AS market_rows FROM market GROUP BY ALL) USING (order_id)
JOIN (
    SELECT order_id, count(*) AS distinct_payments, sum(refunded_amt) AS clean
    FROM (SELECT DISTINCT * FROM refunds)
    GROUP BY ALL
) USING (order_id)
JOIN (
    SELECT order_id, sum(refunded_amt) AS joined
    FROM refunds
    JOIN market USING (order_id)
    GROUP BY ALL
) USING (order_id)
WHERE joined > clean
