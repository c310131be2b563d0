WITH files AS (
    FROM ${fiscal_files} QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY path DESC) = 1
), judged AS (
    SELECT id AS move_id, upper(cfdi_uuid) AS uuid, base_name, content,
        CASE WHEN len(list_filter(
                attachments, lambda a: a.res_model = 'account.move' AND a.name ILIKE '%.xml'
            )) > 0 THEN 'already_attached'
            WHEN path IS NULL THEN 'file_missing'
            ELSE 'attached'
        END AS outcome
    FROM moves
    LEFT JOIN files ON files.uuid = upper(cfdi_uuid)
    WHERE cfdi_uuid IS NOT NULL
)
SELECT move_id, uuid, outcome,
    if(outcome = 'attached', base_name, NULL) AS file_name,
    if(outcome = 'attached', base64(content), NULL) AS datas
FROM judged
