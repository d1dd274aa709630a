WITH spellings AS (
    SELECT 'raw_blocks' AS table_name, trim(hash, ' ') AS key, count(*) AS copies,
           count(DISTINCT (hash, miner)) AS spellings
    FROM raw_blocks
    GROUP BY key, trim(miner, ' '), date, number, difficulty, total_difficulty, size, gas_limit,
             gas_used, base_fee_per_gas, transaction_count, timestamp
    UNION ALL
    SELECT 'raw_transactions', clean.hash, sum(copies), count(DISTINCT spelling)
    FROM clean_transactions GROUP BY clean
    UNION ALL
    SELECT 'raw_contracts', address, sum(copies), count(DISTINCT spelling)
    FROM clean_contracts GROUP BY address, bytecode
),
keys AS (
    SELECT table_name, key, sum(copies) AS copies, sum(spellings) AS spellings, count(*) AS versions
    FROM spellings GROUP BY ALL
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS raw_rows,
       coalesce(sum(spellings), 0)::BIGINT AS distinct_raw,
       coalesce(sum(versions), 0)::BIGINT AS distinct_trimmed,
       count(key) AS distinct_keys, count(key) FILTER (versions > 1) AS conflicting_keys
FROM (VALUES ('raw_blocks'), ('raw_transactions'), ('raw_contracts')) AS names(table_name)
LEFT JOIN keys USING (table_name) GROUP BY table_name
