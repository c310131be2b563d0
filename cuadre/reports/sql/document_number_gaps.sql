WITH used AS (
    SELECT journal_id, move_type, number, count(*) AS uses,
        lead(number) OVER (PARTITION BY journal_id, move_type ORDER BY number) AS next_used
    FROM ${numbered_moves}
    GROUP BY journal_id, move_type, number
)
SELECT journal_id, move_type, number + 1 AS first_number, next_used - 1 AS last_number,
    'gap' AS kind, next_used - number - 1 AS size
FROM used
WHERE next_used > number + 1
UNION ALL
SELECT journal_id, move_type, number, number, 'repeat', uses FROM used WHERE uses > 1
