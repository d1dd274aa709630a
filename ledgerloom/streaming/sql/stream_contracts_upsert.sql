SELECT address, bytecode, block_number, min(last_modified) OVER (PARTITION BY address) AS first_delivered
FROM contract_rows WHERE address IS NOT NULL AND bytecode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address ORDER BY block_number DESC, bytecode DESC) = 1
