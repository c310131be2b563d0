-- DuckDB measures edits in bytes, so this holds for ASCII folios only.
WITH unmatched AS (
    SELECT folio, count(DISTINCT upper(uuid)) AS document_count
    FROM fiscal_docs
    WHERE series = 'PGA' AND NOT EXISTS (FROM sale_orders WHERE channel_order_reference = folio)
    GROUP BY ALL
)
SELECT folio, name AS order_name,
    CASE sign(length(folio) - length(channel_order_reference))
        WHEN 1 THEN 'inserted' WHEN -1 THEN 'deleted' ELSE 'replaced'
    END AS edit,
    document_count, count(*) OVER (PARTITION BY folio) AS choices
FROM unmatched
JOIN sale_orders ON levenshtein(folio, channel_order_reference) = 1
