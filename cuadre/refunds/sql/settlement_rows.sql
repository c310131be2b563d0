-- The settlement feed with its date read strictly and its signed refund.
SELECT order_id,
    CASE WHEN regexp_full_match(date_text, '\d{1,2}/\d{1,2}/\d{4}')
        THEN try_strptime(date_text, '%d/%m/%Y')::DATE
    END AS refund_date,
    (fees - total)::DECIMAL(18, 2) AS refund
FROM settlements
