WITH shipped AS (
    SELECT out_ym, order_name, min(out_timestamp_local) AS shipped_at
    FROM order_xref
    WHERE team_name ILIKE '%bodrexa%' AND out_ym IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY out_ym ORDER BY shipped_at NULLS LAST, order_name) AS position
FROM shipped s
WHERE NOT EXISTS (
    FROM order_xref x
    JOIN fiscal_docs ON folio = x.marketplace_order_id AND series = 'PGA'
    WHERE x.order_name = s.order_name AND year(issued_at) * 100 + month(issued_at)
        IN (s.out_ym, s.out_ym - if(s.out_ym % 100 = 1, 89, 1))
)
