-- Every pairing of a refunded payment with a marketplace row, and the group that it counts for.
SELECT p.*, m.sku_id, m.sku_unit_price,
    if(m.pack_id = 'None', 'order', 'pack') AS level,
    if(m.pack_id = 'None', m.order_id, m.pack_id) AS refund_key,
    p.payment_date_last_modified::DATE BETWEEN '2023-01-01' AND '2024-01-31' AS in_period
FROM payments p
JOIN market_orders m USING (order_id)
WHERE p.refunded_amt > 0 AND m.pack_id IS NOT NULL
