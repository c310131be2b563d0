WITH issued AS (
    SELECT upper(uuid) AS uuid, first(total ORDER BY issued_at, total) AS fiscal_total
    FROM fiscal_docs
    GROUP BY 1
), booked AS (
    SELECT upper(cfdi_uuid) AS uuid, count(*) FILTER (state <> 'cancel') AS live,
        min(id) FILTER (state <> 'cancel') AS move_id,
        arg_min(amount_total, id) FILTER (state <> 'cancel') AS ledger_total
    FROM moves
    WHERE cfdi_uuid IS NOT NULL
    GROUP BY 1
)
SELECT uuid, fiscal_total, coalesce(live, 0) AS live_moves, move_id, ledger_total,
    CASE WHEN fiscal_total IS NULL THEN 'not_in_registry'
        WHEN live IS NULL THEN 'not_in_books'
        WHEN live = 0 THEN 'cancelled_in_books'
        WHEN live > 1 THEN 'uuid_reused'
        WHEN abs(fiscal_total - ledger_total) < 1 THEN 'matched'
        ELSE 'amount_differs'
    END AS status
FROM issued
FULL JOIN booked USING (uuid)
