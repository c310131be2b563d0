WITH documents AS (FROM ${routed_documents} WHERE job = 'bridge'),
orders AS (SELECT DISTINCT order_name, order_id, rejection FROM documents),
items AS (
    SELECT o.order_name, product_id, sum(product_qty)::DECIMAL(18, 4) AS quantity,
        row_number() OVER (PARTITION BY o.order_name ORDER BY min([sequence, id])) AS ordinal
    FROM orders o
    JOIN order_lines USING (order_id)
    WHERE rejection IS NULL AND product_id IS NOT NULL
    GROUP BY o.order_name, product_id
)
SELECT order_name, ordinal::INTEGER AS ordinal,
    CASE WHEN uuid IS NULL THEN 'no_fiscal_doc'
        WHEN product_id IS NULL THEN 'unused_fiscal_doc'
        WHEN NOT has_file THEN 'file_missing'
        ELSE 'created'
    END AS outcome,
    product_id, quantity, uuid, invoice_date
FROM items
FULL JOIN (FROM documents WHERE rejection IS NULL) USING (order_name, ordinal)
UNION ALL BY NAME
SELECT order_name, 0 AS ordinal, rejection AS outcome FROM orders WHERE rejection IS NOT NULL
