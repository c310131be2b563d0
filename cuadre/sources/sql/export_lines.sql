-- The non-empty lines of the ERP's export files; record is null unless the line is valid.
WITH lines AS (
    SELECT path, generate_subscripts(pieces, 1)::INTEGER AS line_no, unnest(pieces) AS raw
    FROM (
        SELECT path, string_split(decode(content), chr(10)) AS pieces
        FROM folder_files
        WHERE starts_with(path, 'erp/')
    )
), parsed AS (
    SELECT *, CASE WHEN json_valid(raw) THEN raw END AS doc FROM lines WHERE raw <> ''
)
SELECT path, line_no,
    CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
        AND regexp_full_match(doc ->> '$.write_date', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        AND try_strptime(doc ->> '$.write_date', '%Y-%m-%d %H:%M:%S') IS NOT NULL
        THEN doc
    END AS record
FROM parsed
