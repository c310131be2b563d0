SELECT (year(payment_date_last_modified) * 100 + month(payment_date_last_modified))::INTEGER AS ym,
    count(*) AS row_count, count(*) FILTER (refunded_amt > 0) AS refund_count,
    coalesce(sum(refunded_amt) FILTER (refunded_amt > 0), 0)::DECIMAL(18, 2) AS refunded
FROM payments
GROUP BY ALL
