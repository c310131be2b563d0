SELECT feed, order_team_id AS team_id,
    CASE WHEN age <= 60 THEN '0-60'
        WHEN age <= 90 THEN '61-90'
        WHEN age <= 180 THEN '91-180'
        ELSE '181+'
    END AS bucket,
    count(*) AS order_count, sum(gross)::DECIMAL(18, 2) AS refunded, min(refund_date) AS oldest,
    count(*) FILTER (has_rinv) AS blocked
FROM (SELECT *, DATE '2024-03-01' - refund_date AS age FROM ${refunded_orders})
WHERE NOT has_note
GROUP BY ALL
