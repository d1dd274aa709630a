WITH batch AS (
    SELECT 'BLOCKS' AS target_table, partition_date, broken_rules, copies FROM clean_blocks
    UNION ALL SELECT 'TRANSACTIONS', partition_date, broken_rules, copies FROM clean_transactions
    UNION ALL SELECT 'CONTRACTS', partition_date, '', copies FROM clean_contracts
),
failures AS (
    SELECT target_table, partition_date, failed_rule, count(*) AS violations
    FROM batch, unnest(string_split(broken_rules, ',')) AS rules(failed_rule)
    WHERE failed_rule <> '' GROUP BY target_table, partition_date, failed_rule
    QUALIFY row_number() OVER (PARTITION BY target_table, partition_date ORDER BY list_position(
        ['transaction_count', 'gas_used', 'base_fee_per_gas', 'nonce', 'value', 'max_fee_per_gas'],
        failed_rule)) = 1
),
sizes AS (
    SELECT target_table, partition_date, sum(copies)::BIGINT AS rows_read, count(*) AS rows_clean
    FROM batch WHERE partition_date IS NOT NULL GROUP BY ALL
)
SELECT sizes.*, if(failed_rule IS NULL, 'loaded', 'rejected') AS status, failed_rule,
       coalesce(violations, 0) AS violations, if(failed_rule IS NULL, rows_clean, 0) AS rows_loaded
FROM sizes LEFT JOIN failures USING (target_table, partition_date)
