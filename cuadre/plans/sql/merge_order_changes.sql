-- The snapshot row is the first version of each order, and it mentions every field.
WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY write_date, path, line_no) AS n
    FROM ${export_records}
    WHERE valid
    UNION ALL BY NAME
    SELECT id, name, state, partner_id, amount_total, note, false AS deleted, 0 AS n,
        ['name', 'state', 'partner_id', 'amount_total', 'note'] AS fields
    FROM sale_orders
)
SELECT id,
    last(name ORDER BY n) FILTER ('name' IN fields) AS name,
    last(state ORDER BY n) FILTER ('state' IN fields) AS state,
    last(partner_id ORDER BY n) FILTER ('partner_id' IN fields) AS partner_id,
    last(amount_total ORDER BY n) FILTER ('amount_total' IN fields) AS amount_total,
    last(note ORDER BY n) FILTER ('note' IN fields) AS note,
    CASE WHEN min(n) > 0 THEN 'inserted' WHEN max(n) > 0 THEN 'updated' ELSE 'kept' END AS action
FROM versions
GROUP BY id
HAVING NOT bool_or(deleted)
