WITH ranked AS (
    SELECT row_no, list_name, row_number() OVER (PARTITION BY list_name ORDER BY row_no) - 1 AS n
    FROM work_lists
)
SELECT row_no, list_name, n // 1000 + 1 AS batch_no, (n % 1000 + 1)::INTEGER AS position,
    (count(*) OVER (PARTITION BY list_name, n // 1000))::INTEGER AS batch_size
FROM ranked
