WITH named AS (
    SELECT invoice_id, order_name, count(*) AS times FROM ${named_orders} GROUP BY ALL
), linked AS (
    SELECT DISTINCT unnest(ids) AS invoice_id, name AS order_name, true AS is_linked
    FROM ${order_invoice_ids}
)
SELECT invoice_id, order_name, coalesce(times, 0)::INTEGER AS times_named,
    CASE WHEN times IS NULL THEN 'not_named'
        WHEN is_linked THEN 'ok'
        WHEN order_name IN (SELECT name FROM sale_orders) THEN 'not_linked'
        ELSE 'order_missing'
    END AS status
FROM named
FULL JOIN linked USING (invoice_id, order_name)
WHERE invoice_id IN (
    SELECT id
    FROM moves
    WHERE move_type = 'out_invoice' AND upper(partner_name) = 'PÚBLICO EN GENERAL'
)
