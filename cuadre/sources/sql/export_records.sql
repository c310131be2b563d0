-- The export lines with their typed values and the names of the fields that they mention.
WITH shaped AS (
    SELECT *,
        json_type(record, '$.partner_id[*]') = ['UBIGINT', 'VARCHAR'] AS partner_is_pair,
        json_type(record, '$.team_id[*]') = ['UBIGINT', 'VARCHAR'] AS team_is_pair
    FROM ${export_lines}
)
SELECT path, line_no, record IS NOT NULL AS valid,
    (record ->> '$.id')::BIGINT AS id,
    (record ->> '$.write_date')::TIMESTAMP AS write_date,
    CASE WHEN record IS NOT NULL
        THEN (record -> '$.deleted')::VARCHAR IS NOT DISTINCT FROM 'true'
    END AS deleted,
    if(json_type(record, '$.name') = 'VARCHAR', nullif(record ->> '$.name', ''), NULL) AS name,
    if(json_type(record, '$.state') = 'VARCHAR', nullif(record ->> '$.state', ''), NULL) AS state,
    if(partner_is_pair, record ->> '$.partner_id[0]', NULL)::BIGINT AS partner_id,
    if(partner_is_pair, nullif(record ->> '$.partner_id[1]', ''), NULL) AS partner_name,
    if(team_is_pair, record ->> '$.team_id[0]', NULL)::BIGINT AS team_id,
    if(team_is_pair, nullif(record ->> '$.team_id[1]', ''), NULL) AS team_name,
    CASE WHEN json_type(record, '$.amount_total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(record ->> '$.amount_total' AS DECIMAL(18, 2))
    END AS amount_total,
    CASE WHEN json_type(record, '$.invoice_ids') = 'ARRAY'
        AND list_has_all(['BIGINT', 'UBIGINT'], json_type(record, '$.invoice_ids[*]'))
        THEN (record -> '$.invoice_ids')::BIGINT[]
    END AS invoice_ids,
    if(json_type(record, '$.note') = 'VARCHAR', nullif(record ->> '$.note', ''), NULL) AS note,
    json_keys(record) AS fields
FROM shaped
