SELECT order_id, status_detail, pay_status, count(*) AS payment_count,
    sum(paid_amt)::DECIMAL(18, 2) AS paid_amt, sum(refunded_amt)::DECIMAL(18, 2) AS refunded_amt
FROM payments
WHERE refunded_amt > 0
GROUP BY ALL
