-- New names are stated for invoices, credit notes and manual entries.
WITH listed AS (
    SELECT move_id, min(row_no) AS row_no
    FROM work_lists
    WHERE list_name = 'post' AND move_id IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT journal_id, move_type, max(number) AS last_number FROM ${numbered_moves} GROUP BY ALL
), numbered AS (
    SELECT *,
        CASE WHEN state = 'draft' THEN coalesce(last_number, 0)
            + row_number() OVER (PARTITION BY journal_id, move_type, state ORDER BY row_no)
        END AS number
    FROM listed
    LEFT JOIN moves ON id = move_id
    LEFT JOIN series USING (journal_id, move_type)
)
SELECT move_id,
    CASE WHEN id IS NULL THEN 'invoice_missing'
        WHEN state <> 'draft' THEN 'not_draft'
        ELSE 'posted'
    END AS outcome,
    journal_id, move_type, number,
    CASE WHEN number IS NULL THEN name ELSE printf(
        '%s-J%d/%d/%05d',
        CASE move_type WHEN 'out_invoice' THEN 'INV' WHEN 'out_refund' THEN 'RINV' ELSE 'POL' END,
        journal_id, coalesce(year(invoice_date), 2024), number
    ) END AS name
FROM numbered
