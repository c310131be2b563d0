WITH billing AS (
    SELECT o.id, min(invoice_date) AS billed_on
    FROM (SELECT id, unnest(ids) AS move_id FROM ${order_invoice_ids}) o
    JOIN moves m ON m.id = move_id AND move_type = 'out_invoice' AND state = 'posted'
    GROUP BY ALL
), order_days AS (
    SELECT team_id, day::DATE AS day, amount_total,
        date_order::DATE <= day AND (billed_on IS NULL OR day < billed_on) AS waiting
    FROM sale_orders
    LEFT JOIN billing USING (id),
        generate_series(DATE '2023-01-01', DATE '2024-02-29', INTERVAL 1 DAY) AS days(day)
    WHERE state IN ('sale', 'done')
)
SELECT team_id, day, count(*) FILTER (waiting) AS waiting_orders,
    coalesce(sum(amount_total) FILTER (waiting), 0)::DECIMAL(18, 2) AS waiting_amount
FROM order_days
GROUP BY ALL
