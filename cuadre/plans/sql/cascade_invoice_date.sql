WITH dates AS (
    SELECT move_id, arg_max(new_date, row_no) AS new_date
    FROM work_lists
    WHERE list_name = 'real_date' AND new_date IS NOT NULL AND move_id IN (SELECT id FROM moves)
    GROUP BY ALL
)
SELECT id AS line_id, move_id,
    coalesce(split_part(account_name, ' ', 1) IN ('107.05.01', '501-001-001'), false) AS exempt,
    l.date AS old_date, l.date_maturity AS old_maturity,
    if(exempt, l.date, new_date) AS date, new_date AS date_maturity
FROM move_lines l
JOIN dates USING (move_id)
