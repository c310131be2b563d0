WITH lines AS (
    SELECT moves.id AS move_id, amount_untaxed AS old_untaxed, amount_total AS old_total,
        cfdi_uuid IS NOT NULL AS is_stamped,
        if(on_document, NULL, split_part(account_name, ' ', 1)) AS account,
        if(move_type = 'out_invoice', -balance, balance) AS booked,
        CASE WHEN on_document
            THEN round(quantity::DECIMAL(38, 4) * price_unit * (100 - discount) * 0.01, 2)
        END AS net,
        if(tax_ids[1] = 1, round(net * 0.16, 2), 0) AS line_tax
    FROM moves
    LEFT JOIN move_lines ON move_lines.move_id = moves.id
    WHERE state = 'draft' AND move_type IN ('out_invoice', 'out_refund')
), sums AS (
    SELECT move_id, old_untaxed, old_total, is_stamped, count(net) AS line_count,
        bool_and(booked = net) AS lines_agree,
        coalesce(sum(net), 0) AS untaxed, coalesce(sum(line_tax), 0) AS tax,
        coalesce(sum(booked) FILTER (account = '209.01.01'), 0) AS booked_tax,
        coalesce(sum(-booked) FILTER (account = '105.01.01'), 0) AS receivable,
        count(*) FILTER (account = '209.01.01') > 1
            OR count(*) FILTER (account = '105.01.01') > 1 AS is_split
    FROM lines
    GROUP BY move_id, old_untaxed, old_total, is_stamped
)
SELECT move_id,
    CASE WHEN line_count = 0 THEN 'no_lines'
        WHEN lines_agree AND old_untaxed = untaxed AND booked_tax = tax
            AND old_total = untaxed + tax AND receivable = untaxed + tax THEN 'already_right'
        WHEN is_stamped THEN 'stamped'
        WHEN is_split THEN 'split_lines'
        ELSE 'retotalled'
    END AS outcome,
    old_untaxed, booked_tax::DECIMAL(18, 2) AS old_tax, old_total,
    untaxed::DECIMAL(18, 2) AS amount_untaxed, tax::DECIMAL(18, 2) AS amount_tax,
    (untaxed + tax)::DECIMAL(18, 2) AS amount_total
FROM sums
