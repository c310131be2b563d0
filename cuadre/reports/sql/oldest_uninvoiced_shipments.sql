WITH waiting AS (
    SELECT team_id, name, amount_total, min(out_timestamp_local) AS shipped_at
    FROM sale_orders
    JOIN order_xref ON order_name = name
    WHERE state = 'done' AND invoice_count < 1 AND out_timestamp_local IS NOT NULL
    GROUP BY ALL
)
SELECT team_id,
    (row_number() OVER (PARTITION BY team_id ORDER BY shipped_at, name))::INTEGER AS position,
    name AS order_name, shipped_at, amount_total,
    (DATE '2024-03-01' - shipped_at::DATE)::INTEGER AS days_waiting
FROM waiting
QUALIFY position <= 10
