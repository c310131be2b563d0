WITH listed AS (
    SELECT move_id, m.*,
        list_filter(coalesce(attachments, []), lambda a: a.res_model = 'account.move') AS own,
        len(list_filter(coalesce(edi_records, []), lambda e: e.edi_format_name = 'CFDI (3.3)'))
            AS stuck
    FROM (SELECT DISTINCT move_id FROM work_lists WHERE list_name = 'repair_edi')
    LEFT JOIN moves m ON m.id = move_id
    WHERE move_id IS NOT NULL
), judged AS (
    SELECT *,
        CASE WHEN id IS NULL THEN 'invoice_missing'
            WHEN edi_state = 'sent' THEN 'already_sent'
            WHEN len(own) = 0 THEN 'no_attachment'
            WHEN stuck = 0 THEN 'no_edi_record'
            ELSE 'repaired'
        END AS outcome
    FROM listed
)
SELECT move_id, outcome, list_min(list_transform(own, lambda a: a.id)) AS attachment_id,
    stuck::INTEGER AS replaced_records, (len(edi_records) - stuck)::INTEGER AS kept_records,
    usage AS old_usage, if(upper(partner_name) = 'PÚBLICO EN GENERAL', 'S01', usage) AS new_usage
FROM judged
WHERE outcome = 'repaired'
UNION ALL BY NAME
SELECT move_id, outcome FROM judged WHERE outcome <> 'repaired'
