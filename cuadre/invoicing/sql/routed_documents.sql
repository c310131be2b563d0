-- For each invoicing job, the fiscal documents that it takes up, numbered within their order.
WITH period_docs AS (
    FROM fiscal_docs WHERE issued_at::DATE BETWEEN '2023-01-01' AND '2024-01-31'
), reached AS (
    SELECT 'per_unit' AS job, upper(uuid) AS uuid, o.name AS order_name, issued_at
    FROM period_docs
    JOIN sale_orders o ON o.channel_order_reference = folio
    WHERE channel ILIKE '%bodrexa%' AND team_name ILIKE '%bodrexa%'
        AND state NOT IN ('draft', 'sent', 'cancel')
    UNION ALL
    SELECT 'reinvoice', upper(uuid), order_name, issued_at
    FROM fiscal_docs
    JOIN order_xref ON marketplace_order_id = folio
    WHERE folio IN (SELECT folio FROM work_lists WHERE list_name = 'reinvoice')
    UNION ALL
    SELECT 'bridge', upper(uuid), order_name, issued_at
    FROM period_docs
    JOIN work_lists USING (folio)
    JOIN order_xref USING (marketplace_order_id)
    WHERE list_name = 'folio_bridge'
), once AS (
    FROM reached
    QUALIFY row_number() OVER (PARTITION BY job, uuid ORDER BY order_name, issued_at) = 1
)
SELECT job, order_name, o.id AS order_id, uuid, issued_at, issued_at::DATE AS invoice_date,
    row_number() OVER (PARTITION BY job, order_name ORDER BY issued_at, uuid) AS ordinal,
    uuid IN (SELECT uuid FROM ${fiscal_files}) AS has_file,
    CASE WHEN o.id IS NULL THEN 'order_missing'
        WHEN o.state <> 'done' THEN 'wrong_state'
        WHEN o.invoice_count > 0 AND job <> 'reinvoice' THEN 'already_invoiced'
    END AS rejection
FROM once
LEFT JOIN sale_orders o ON o.name = order_name
