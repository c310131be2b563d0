WITH nets AS (
    SELECT order_id, tax_ids[1] = 1 AS taxed,
        round(product_qty::DECIMAL(38, 4) * price_unit * (100 - discount) * 0.01, 2) AS net
    FROM order_lines
), sums AS (
    SELECT order_id, count(*) AS lines, sum(net) AS net,
        sum(if(taxed, round(net * 0.16, 2), 0)) AS tax
    FROM nets
    GROUP BY ALL
), judged AS (
    SELECT *,
        CASE WHEN rejection IS NOT NULL THEN rejection
            WHEN lines IS NULL THEN 'no_lines'
            WHEN NOT has_file THEN 'file_missing'
            ELSE 'created'
        END AS outcome
    FROM ${routed_documents}
    LEFT JOIN sums USING (order_id)
    WHERE job = 'bridge' AND ordinal = 1
)
SELECT order_name, uuid, invoice_date, outcome,
    if(outcome = 'created', lines, NULL) AS line_count,
    if(outcome = 'created', net, NULL)::DECIMAL(18, 2) AS amount_untaxed,
    if(outcome = 'created', net + tax, NULL)::DECIMAL(18, 2) AS amount_total
FROM judged
