WITH requests AS (
    SELECT move_id AS id, list(DISTINCT list_name) AS lists,
        arg_max(new_date, row_no) FILTER (list_name = 'real_date' AND new_date IS NOT NULL)
            AS real_date
    FROM work_lists
    GROUP BY ALL
), judged AS (
    SELECT *, state = 'draft' AND 'redate' IN lists AS redated FROM moves JOIN requests USING (id)
), numbered AS (
    SELECT move_id, number, name AS new_name FROM ${post_documents} WHERE outcome = 'posted'
), names AS (
    SELECT id AS move_id, name AS old_name, number,
        year(coalesce(real_date, if(redated, NULL, invoice_date), DATE '2024-03-01')) AS year,
        coalesce(regexp_replace(new_name, '/\d+/', '/' || year || '/'), name) AS move_name
    FROM judged
    LEFT JOIN numbered ON id = numbered.move_id
), settings AS (
    SELECT id AS move_id, 'invoice_date' AS field, invoice_date::VARCHAR AS old_value,
        coalesce(real_date::VARCHAR, '2024-03-01') AS new_value,
        CASE WHEN real_date IS NOT NULL THEN 'real_date' WHEN redated THEN 'redate' END AS list_name
    FROM judged
    UNION ALL
    SELECT id, 'invoice_payment_term_id', invoice_payment_term_id::VARCHAR, '1',
        CASE WHEN real_date IS NOT NULL THEN 'real_date'
            WHEN 'payment_term' IN lists THEN 'payment_term'
            WHEN redated THEN 'redate'
        END
    FROM judged
    UNION ALL
    SELECT id, 'state', state, 'posted', if(state = 'draft' AND 'post' IN lists, 'post', NULL)
    FROM judged
    UNION ALL
    SELECT move_id, 'name', old_name, number::VARCHAR, 'post' FROM names WHERE number IS NOT NULL
)
SELECT move_id, field, old_value, new_value, move_name, list_name, DATE '2024-03-01' AS run_date
FROM settings
JOIN names USING (move_id)
WHERE list_name IS NOT NULL AND old_value IS DISTINCT FROM new_value
