WITH paired AS (
    SELECT n.id AS note_id, n.state, i.id AS invoice_id,
        i.amount_total - sum(n.amount_total) OVER (PARTITION BY i.id ORDER BY n.id) AS remaining,
        i.state = 'posted' AS is_posted,
        n.invoice_origin <> '' AND list_contains(
            [trim(piece, ' ') FOR piece IN string_split(i.invoice_origin, ',')], n.invoice_origin
        ) AS is_named,
        n.partner_id IS NOT DISTINCT FROM i.partner_id AS same_customer,
        upper(n.origin) IN ('01|' || upper(i.cfdi_uuid), '03|' || upper(i.cfdi_uuid)) AS is_related
    FROM moves n
    LEFT JOIN moves i ON i.id = n.reversed_entry_id AND i.move_type = 'out_invoice'
    WHERE n.move_type = 'out_refund' AND n.state <> 'cancel'
)
SELECT note_id, state, invoice_id, remaining::DECIMAL(18, 2) AS remaining,
    CASE WHEN invoice_id IS NULL THEN ['no_invoice'] ELSE [
        finding FOR finding IN [
            if(is_posted, NULL, 'invoice_not_posted'),
            if(is_named, NULL, 'not_in_invoice'),
            if(same_customer, NULL, 'other_customer'),
            if(is_related, NULL, 'wrong_relation'),
            if(remaining < -1, 'invoice_exceeded', NULL)
        ] IF finding IS NOT NULL
    ] END AS findings
FROM paired
