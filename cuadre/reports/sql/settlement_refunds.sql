SELECT order_id, count(*) AS row_count, sum(refund)::DECIMAL(18, 2) AS refund,
    min(refund_date) AS first_date, max(refund_date) AS last_date
FROM ${settlement_rows}
WHERE refund > 0 AND refund_date BETWEEN DATE '2023-01-01' AND DATE '2024-01-31'
GROUP BY order_id
