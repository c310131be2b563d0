-- For each invoicing job, the n-th unit of an order beside its n-th document.
WITH documents AS ${routed_documents},
orders AS (SELECT DISTINCT job, order_name, order_id, rejection FROM documents),
units AS (
    SELECT *, row_number() OVER (PARTITION BY job, order_name ORDER BY sequence, id) AS ordinal
    FROM (
        SELECT job, o.order_name, l.sequence, l.id, l.price_unit, unnest(range(l.units))
        FROM orders o
        JOIN ${billable_lines} l USING (order_id)
        WHERE rejection IS NULL
    )
)
SELECT job, order_name, ordinal::INTEGER AS ordinal,
    CASE WHEN uuid IS NULL THEN 'no_fiscal_doc'
        WHEN id IS NULL THEN 'unused_fiscal_doc'
        WHEN NOT has_file THEN 'file_missing'
        ELSE 'created'
    END AS outcome,
    id AS order_line_id, price_unit, uuid, invoice_date
FROM units
FULL JOIN (FROM documents WHERE rejection IS NULL) USING (job, order_name, ordinal)
UNION ALL BY NAME
SELECT job, order_name, 0 AS ordinal, rejection AS outcome FROM orders WHERE rejection IS NOT NULL
