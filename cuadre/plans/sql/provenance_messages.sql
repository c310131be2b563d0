WITH split AS (
    SELECT m.id, m.move_type, s.name AS source_invoice, upper(s.cfdi_uuid) AS source_uuid,
        list_transform(string_split(coalesce(m.invoice_origin, ''), ','), lambda x: trim(x, ' '))
            AS pieces,
        list_filter(pieces, lambda x, i: x <> '' AND list_position(pieces, x) = i) AS orders
    FROM moves m
    LEFT JOIN moves s ON s.id = if(m.move_type = 'out_refund', m.reversed_entry_id, NULL)
    WHERE m.move_type IN ('out_invoice', 'out_refund')
)
SELECT id AS move_id,
    CASE WHEN move_type = 'out_refund' THEN 'credit_note'
        WHEN len(orders) > 1 THEN 'global_invoice'
        ELSE 'invoice'
    END AS kind,
    len(orders)::INTEGER AS order_count, source_invoice, source_uuid, 'comment' AS message_type,
    concat_ws(
        ' ',
        'Document type: ' || replace(kind, '_', ' ') || '.',
        'Orders: ' || nullif(array_to_string(orders, ', '), '') || '.',
        'Reverses invoice ' || source_invoice || '.',
        'Fiscal document of that invoice: ' || source_uuid || '.'
    ) AS body
FROM split
