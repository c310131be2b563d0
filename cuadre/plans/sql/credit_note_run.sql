SELECT order_name, rule, outcome,
    count(DISTINCT invoice_id) FILTER (outcome = 'created') AS note_count,
    min(invoice_id) FILTER (outcome = 'created') AS invoice_id
FROM ${rule_verdicts}
GROUP BY order_name, rule, outcome
QUALIFY row_number() OVER (PARTITION BY order_name ORDER BY outcome <> 'created', rule) = 1
