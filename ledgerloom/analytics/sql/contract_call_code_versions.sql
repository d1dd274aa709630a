WITH observations AS (
    SELECT address, block_number AS observed_block, max(bytecode) AS code FROM contract_rows
    WHERE address IS NOT NULL AND bytecode IS NOT NULL AND block_number IS NOT NULL GROUP BY ALL
),
latest AS (SELECT address AS to_address, arg_max(code, observed_block) AS latest_code FROM observations GROUP BY ALL)
SELECT hash, to_address, block_number, receipt_status, observed_block, sha256(code) AS code_sha256,
       code = latest_code AS is_latest_code
FROM transactions JOIN latest USING (to_address)
LEFT JOIN observations ON address = to_address AND observed_block <= block_number
QUALIFY row_number() OVER (PARTITION BY hash ORDER BY observed_block DESC) = 1
