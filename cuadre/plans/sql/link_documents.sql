WITH listed AS (
    SELECT so_name AS name, list(DISTINCT move_id ORDER BY move_id) AS listed
    FROM work_lists
    WHERE list_name = 'link' AND move_id IN (SELECT id FROM moves)
    GROUP BY ALL
), split AS (
    SELECT name,
        list_filter(ids, lambda x, i: list_position(ids, x) = i) AS old,
        list_filter(listed, lambda x: NOT list_contains(ids, x)) AS fresh
    FROM ${order_invoice_ids}
    JOIN listed USING (name)
)
SELECT name AS order_name, old || fresh AS invoice_ids, len(fresh)::INTEGER AS added,
    len(old || fresh)::INTEGER AS invoice_count
FROM split
