WITH reached AS (
    SELECT 'direct' AS route, name AS order_name, upper(uuid) AS uuid, issued_at
    FROM fiscal_docs
    JOIN sale_orders ON channel_order_reference = folio
    UNION ALL
    SELECT 'xref', order_name, upper(uuid), issued_at
    FROM fiscal_docs
    JOIN order_xref ON marketplace_order_id = folio
    UNION ALL
    SELECT 'bridge', order_name, upper(uuid), issued_at
    FROM fiscal_docs
    JOIN work_lists USING (folio)
    JOIN order_xref USING (marketplace_order_id)
    WHERE list_name = 'folio_bridge'
), once AS (
    FROM reached
    QUALIFY row_number() OVER (PARTITION BY route, uuid ORDER BY order_name, issued_at) = 1
)
SELECT route, order_name, count(*)::INTEGER AS document_count,
    list(struct_pack(uuid, issued_at) ORDER BY issued_at, uuid) AS documents
FROM once
GROUP BY route, order_name
