WITH sizes AS (
    SELECT 'order_lines' AS table_name, count(*) AS lines FROM order_lines GROUP BY order_id
    UNION ALL
    SELECT 'move_lines', count(*) FROM move_lines GROUP BY move_id
), judged AS (
    SELECT *, lines > least(100000, sum(lines) OVER (PARTITION BY table_name) // 100) AS is_giant
    FROM sizes
)
SELECT table_name, sum(if(is_giant, 0, lines))::BIGINT AS bucketed_rows,
    count(*) FILTER (is_giant) AS giants, sum(if(is_giant, lines, 0))::BIGINT AS giant_rows
FROM judged
GROUP BY ALL
