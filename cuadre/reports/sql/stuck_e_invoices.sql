WITH unsent AS (
    SELECT id, list_filter(attachments, lambda a: a.res_model = 'account.move') AS own,
        len(list_filter(edi_records, lambda e: e.edi_format_name = 'CFDI (3.3)')) AS stuck
    FROM moves
    WHERE move_type IN ('out_invoice', 'out_refund') AND state = 'posted'
        AND edi_state IS DISTINCT FROM 'sent'
)
SELECT id AS move_id, list_min(list_transform(own, lambda a: a.id)) AS attachment_id,
    stuck::INTEGER AS stuck_records,
    EXISTS (FROM work_lists w WHERE list_name = 'repair_edi' AND w.move_id = id) AS listed
FROM unsent
WHERE len(own) > 0 AND stuck > 0
