WITH cells AS (
    SELECT 'raw_blocks' AS table_name, column_name, cell
    FROM raw_blocks UNPIVOT INCLUDE NULLS (cell FOR column_name IN (hash, miner))
    UNION ALL
    SELECT 'raw_transactions', column_name, cell FROM raw_transactions UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (hash, block_hash, from_address, to_address, receipt_contract_address))
    UNION ALL
    SELECT 'raw_contracts', column_name, cell
    FROM raw_contracts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (address, bytecode))
),
judged AS (
    SELECT *, trim(cell, ' ') AS trimmed,
           CASE WHEN column_name LIKE '%hash' THEN '{32}' WHEN column_name = 'bytecode' THEN '*'
                ELSE '{20}' END AS pairs,
           CASE WHEN cell IS NULL THEN 'null' WHEN trimmed = '' THEN 'empty'
                WHEN regexp_full_match(trimmed, '0x(?:[0-9a-f]{2})' || pairs) THEN 'valid'
                WHEN regexp_full_match(trimmed, '0x(?:[0-9a-fA-F]{2})' || pairs) THEN 'upper_case'
                ELSE 'malformed' END AS verdict
    FROM cells
)
SELECT table_name, column_name, verdict, count(*) AS cells,
       count(*) FILTER (trimmed <> cell) AS padded
FROM judged GROUP BY ALL
