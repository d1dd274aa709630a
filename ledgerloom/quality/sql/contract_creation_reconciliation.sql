WITH created AS (
    SELECT receipt_contract_address AS address, hash AS creation_hash, from_address AS deployer,
           count(*) OVER (PARTITION BY address) AS creations
    FROM transactions WHERE receipt_status = 1 AND address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY block_number NULLS LAST, hash) = 1
),
delivered AS (
    SELECT address, count(DISTINCT bytecode) AS code_versions
    FROM contract_rows WHERE address IS NOT NULL GROUP BY address
)
SELECT address,
       CASE WHEN created.address IS NULL THEN 'no_creation'
            WHEN delivered.address IS NULL THEN 'not_delivered' ELSE 'matched' END AS status,
       coalesce(creations, 0) AS creations, coalesce(code_versions, 0) AS code_versions,
       creation_hash, deployer
FROM created FULL JOIN delivered USING (address)
