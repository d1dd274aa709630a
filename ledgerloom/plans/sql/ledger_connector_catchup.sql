WITH arrivals AS (
    SELECT 'BLOCKS' AS target_table, date, first_delivered,
           transaction_count < 0 OR gas_used > gas_limit OR base_fee_per_gas > gas_used AS is_bad
    FROM (SELECT * EXCLUDE (parent_hash, last_modified), min(last_modified) AS first_delivered
          FROM raw_blocks GROUP BY ALL)
    UNION ALL SELECT 'TRANSACTIONS', date, first_delivered, broken_rules <> '' FROM clean_transactions
    UNION ALL SELECT 'CONTRACTS', date, min(last_modified), false FROM raw_contracts GROUP BY date, address, bytecode
),
runs(load_run, cutoff) AS (
    VALUES (1, epoch_us(TIMESTAMP '2025-12-24 12:00:00')), (2, epoch_us(TIMESTAMP '2026-01-20 12:00:00')), (3, NULL)
),
seen AS (
    SELECT load_run, target_table, partition_date, count(*) AS rows_seen, count(*) FILTER (is_bad) AS bad_rows
    FROM arrivals JOIN real_days USING (date) JOIN runs ON cutoff IS NULL OR epoch_us(first_delivered) < cutoff
    GROUP BY ALL
),
batches AS (
    SELECT *, coalesce(max(rows_seen) FILTER (bad_rows = 0) OVER (
        PARTITION BY target_table, partition_date ORDER BY load_run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS held_before
    FROM seen
)
SELECT load_run, target_table, partition_date, rows_seen - held_before AS batch_rows, bad_rows,
       if(bad_rows = 0, 'loaded', 'rejected') AS status, if(bad_rows = 0, rows_seen, held_before) AS rows_held
FROM batches WHERE rows_seen > held_before
