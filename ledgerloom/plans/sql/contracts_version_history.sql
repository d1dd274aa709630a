WITH observations AS (
    SELECT address, block_number, max(bytecode) AS code FROM contract_rows
    WHERE address IS NOT NULL AND bytecode IS NOT NULL AND block_number IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT * FROM observations
    QUALIFY code IS DISTINCT FROM lag(code) OVER (PARTITION BY address ORDER BY block_number)
)
SELECT address, (row_number() OVER chain)::INTEGER AS version, sha256(code) AS code_sha256,
       block_number AS valid_from_block, lead(block_number) OVER chain AS valid_to_block,
       valid_to_block IS NULL AS is_current
FROM starts WINDOW chain AS (PARTITION BY address ORDER BY block_number)
