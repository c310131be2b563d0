WITH nets AS (
    SELECT move_id, tax_ids[1] = 1 AS taxed,
        round(quantity::DECIMAL(38, 4) * price_unit * (100 - discount) * 0.01, 2) AS net
    FROM move_lines
    WHERE on_document
), sums AS (
    SELECT id, amount_total AS stated, count(net) AS line_count, coalesce(sum(net), 0) AS untaxed,
        sum(if(taxed, round(net * 0.16, 2), 0)) AS tax
    FROM moves
    LEFT JOIN nets ON move_id = id
    WHERE move_type IN ('out_invoice', 'out_refund')
    GROUP BY ALL
)
SELECT id AS move_id, line_count, untaxed::DECIMAL(18, 2) AS amount_untaxed,
    tax::DECIMAL(18, 2) AS amount_tax, (untaxed + tax)::DECIMAL(18, 2) AS amount_total,
    CASE sign(abs(amount_total - stated) - 1)
        WHEN -1 THEN 'matches' WHEN 1 THEN 'differs' ELSE 'borderline'
    END AS verdict
FROM sums
