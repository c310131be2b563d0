WITH found AS (
    FROM (
        SELECT id, name, generate_subscripts(pickings, 1) AS place, unnest(pickings) AS p
        FROM sale_orders
    )
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY id, place) = 1
)
SELECT DISTINCT picking_id,
    CASE WHEN id IS NULL THEN 'picking_missing'
        WHEN p.state = 'done' THEN 'already_done'
        WHEN p.state = 'cancel' THEN 'cancelled'
        ELSE 'validated'
    END AS outcome,
    name AS order_name, p.name AS picking_name, p.state AS old_state,
    if(outcome = 'validated', 'done', p.state) AS new_state
FROM work_lists
LEFT JOIN found ON p.id = picking_id
WHERE list_name = 'validate_picking' AND picking_id IS NOT NULL
