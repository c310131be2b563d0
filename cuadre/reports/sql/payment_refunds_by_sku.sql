WITH sums AS (
    SELECT level, refund_key, sku_id, max(payment_date_last_modified) AS last_modified,
        sum(paid_amt)::DECIMAL(18, 2) AS paid_amt,
        sum(refunded_amt)::DECIMAL(18, 2) AS refunded_amt,
        sum(shipping_amt)::DECIMAL(18, 2) AS shipping_amt, nullif(sum(sku_unit_price), 0) AS price
    FROM ${refunded_payment_rows}
    WHERE in_period
    GROUP BY ALL
)
SELECT * EXCLUDE (price), refunded_amt / price AS ratio,
    round((refunded_amt * 100)::BIGINT / (price * 100)::BIGINT)::BIGINT AS units
FROM sums
