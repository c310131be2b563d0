WITH RECURSIVE holders AS (
    SELECT upper(cfdi_uuid) AS uuid, min(id) AS parent FROM moves GROUP BY 1
), links AS (
    SELECT id, origin, parent
    FROM moves
    LEFT JOIN holders ON uuid = if('|' IN origin, upper(origin[strpos(origin, '|') + 1:]), NULL)
), walks AS (
    SELECT id AS move_id, [id] AS visited, origin, parent FROM links WHERE origin IS NOT NULL
    UNION ALL
    SELECT w.move_id, w.visited || [l.id], l.origin, l.parent
    FROM walks w
    JOIN links l ON l.id = w.parent
    WHERE l.id NOT IN w.visited
)
SELECT m.id AS move_id,
    CASE WHEN visited IS NULL THEN 'ring'
        WHEN w.origin IS NULL THEN 'resolved'
        ELSE 'broken'
    END AS status,
    visited[-1] AS root_id, (len(visited) - 1)::INTEGER AS depth
FROM moves m
LEFT JOIN (FROM walks WHERE parent IS NULL) w ON w.move_id = m.id
WHERE m.origin IS NOT NULL
