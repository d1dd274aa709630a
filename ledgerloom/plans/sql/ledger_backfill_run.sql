WITH batch AS (
    SELECT 'BLOCKS' AS target_table, broken_rules, copies
    FROM clean_blocks WHERE year(partition_date) = 2025
    UNION ALL
    SELECT 'TRANSACTIONS', broken_rules, sum(copies)
    FROM clean_transactions WHERE year(partition_date) = 2025 GROUP BY clean, spelling, broken_rules
    UNION ALL
    SELECT 'CONTRACTS', '', sum(copies)
    FROM clean_contracts WHERE year(partition_date) = 2025 GROUP BY spelling
),
failures AS (
    SELECT target_table, failed_rule, count(*) AS violations
    FROM batch, unnest(string_split(broken_rules, ',')) AS rules(failed_rule)
    WHERE failed_rule <> '' GROUP BY target_table, failed_rule
    QUALIFY row_number() OVER (PARTITION BY target_table ORDER BY list_position(
        ['transaction_count', 'gas_used', 'base_fee_per_gas', 'nonce', 'value', 'max_fee_per_gas'],
        failed_rule)) = 1
),
sizes AS (
    SELECT target_table, coalesce(sum(copies), 0)::BIGINT AS rows_read, count(copies) AS rows_clean
    FROM (VALUES ('BLOCKS'), ('TRANSACTIONS'), ('CONTRACTS')) AS targets(target_table)
    LEFT JOIN batch USING (target_table) GROUP BY target_table
)
SELECT sizes.*, if(failed_rule IS NULL, 'loaded', 'rejected') AS status, failed_rule,
       coalesce(violations, 0) AS violations, if(failed_rule IS NULL, rows_clean, 0) AS rows_loaded
FROM sizes LEFT JOIN failures USING (target_table)
