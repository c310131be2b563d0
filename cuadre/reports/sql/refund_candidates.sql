WITH verdicts AS (
    SELECT *, if(rule IN (1, 2, 5, 6), 'payments', 'settlements') AS feed,
        min(rule) FILTER (outcome = 'created') OVER (PARTITION BY order_name) AS winner
    FROM ${rule_verdicts}
)
SELECT DISTINCT order_name, rule, feed, gross AS refund, refund_date,
    if(rule IN (1, 3), NULL, invoice_id) AS invoice_id,
    if(outcome = 'created' AND rule > winner, 'already_credited', outcome) AS outcome
FROM verdicts
JOIN ${refunded_orders} USING (order_name, feed)
