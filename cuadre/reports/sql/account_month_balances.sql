WITH months AS (
    SELECT split_part(account_name, ' ', 1) AS account_code, strftime(date, '%Y%m')::INTEGER AS ym,
        count(*) AS line_count, count(DISTINCT move_id) AS move_count,
        sum(greatest(balance, 0))::DECIMAL(18, 2) AS debit,
        sum(greatest(-balance, 0))::DECIMAL(18, 2) AS credit
    FROM move_lines
    WHERE account_name IS NOT NULL AND move_id IN (SELECT id FROM moves WHERE state = 'posted')
    GROUP BY ALL
)
SELECT *,
    (sum(debit - credit) OVER (PARTITION BY account_code ORDER BY ym))::DECIMAL(18, 2)
        AS closing_balance
FROM months
