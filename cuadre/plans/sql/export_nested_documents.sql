WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY sequence, id) - 1 AS n
    FROM move_lines
    WHERE on_document
), pages AS (
    SELECT move_id, n // 1000 + 1 AS page_no,
        list(struct_pack(id, product_id, quantity, price_unit, tax_id := tax_ids[1]) ORDER BY n)
            AS lines
    FROM ranked
    GROUP BY 1, 2
)
SELECT id AS move_id, coalesce(page_no, 1)::INTEGER AS page_no,
    (count(*) OVER (PARTITION BY id))::INTEGER AS page_count, name, coalesce(lines, []) AS lines
FROM moves
LEFT JOIN pages ON pages.move_id = id
WHERE move_type IN ('out_invoice', 'out_refund')
