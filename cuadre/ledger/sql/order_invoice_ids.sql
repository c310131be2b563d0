-- Every order with the list of move ids in its invoice_ids text; empty if that is unreadable.
SELECT *,
    CASE WHEN regexp_full_match(invoice_ids, '\[\s*(-?\d+\s*(,\s*-?\d+\s*)*)?\]')
        THEN TRY_CAST(regexp_extract_all(invoice_ids, '-?\d+') AS BIGINT[])
        ELSE []
    END AS ids
FROM sale_orders
