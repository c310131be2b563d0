WITH shipped AS (
    SELECT order_name AS name, min(out_timestamp_local) AS shipped_at
    FROM order_xref
    WHERE team_name ILIKE '%bodrexa%' AND out_timestamp_local IS NOT NULL
    GROUP BY ALL
), nets AS (
    SELECT order_id, tax_ids[1] = 1 AS taxed,
        round(qty_delivered::DECIMAL(38, 4) * price_unit * (100 - discount) * 0.01, 2) AS net
    FROM order_lines
), sums AS (
    SELECT order_id AS id, count(*) AS lines, sum(net) AS net,
        sum(if(taxed, round(net * 0.16, 2), 0)) AS tax
    FROM nets
    GROUP BY ALL
), queue AS (
    SELECT name, lines, net, tax, row_number() OVER (ORDER BY shipped_at, name) AS place
    FROM sale_orders
    JOIN shipped USING (name)
    JOIN sums USING (id)
    WHERE state = 'done' AND invoice_count < 1 AND name NOT IN (
        SELECT order_name
        FROM order_xref
        JOIN fiscal_docs ON folio = marketplace_order_id AND series = 'PGA'
    )
)
SELECT (place - 1) // 1000 + 1 AS batch_no, count(*) AS order_count,
    sum(lines)::BIGINT AS line_count, string_agg(name, ', ' ORDER BY place) AS invoice_origin,
    sum(net)::DECIMAL(18, 2) AS amount_untaxed, sum(net + tax)::DECIMAL(18, 2) AS amount_total
FROM queue
GROUP BY ALL
