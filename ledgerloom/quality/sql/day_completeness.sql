WITH dated AS (
    SELECT 'raw_blocks' AS table_name, date FROM raw_blocks
    UNION ALL SELECT 'raw_transactions', date FROM raw_transactions
    UNION ALL SELECT 'raw_contracts', date FROM raw_contracts
),
delivered AS (
    SELECT table_name, partition_date, count(*) AS n
    FROM dated JOIN real_days USING (date) GROUP BY ALL
),
calendar AS (
    SELECT unnest(['raw_blocks', 'raw_transactions', 'raw_contracts']) AS table_name, partition_date
    FROM (SELECT unnest(generate_series(min(partition_date), max(partition_date), INTERVAL 1 DAY))::DATE
                     AS partition_date
          FROM delivered)
)
SELECT table_name, partition_date, coalesce(n, 0) AS row_count,
       CASE WHEN count(*) OVER week = 7 THEN quantile_disc(coalesce(n, 0), 0.5) OVER week END AS baseline,
       CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < baseline / 2 THEN 'low'
            WHEN row_count > baseline * 2 THEN 'high' ELSE 'ok' END AS status
FROM calendar LEFT JOIN delivered USING (table_name, partition_date)
WINDOW week AS (PARTITION BY table_name ORDER BY partition_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
