SELECT (year(refund_date) * 100 + month(refund_date))::INTEGER AS ym, count(*) AS row_count,
    count(*) FILTER (refund > 0) AS refund_count,
    coalesce(sum(refund) FILTER (refund > 0), 0)::DECIMAL(18, 2) AS refunded
FROM ${settlement_rows}
GROUP BY ALL
