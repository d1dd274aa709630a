WITH found AS (
    SELECT b.hash, b.number, b.transaction_count, count(i.hash) AS found_transactions, b.gas_used,
           coalesce(sum(i.receipt_gas_used), 0) AS gas
    FROM blocks b LEFT JOIN inclusions i ON i.block_hash = b.hash GROUP BY ALL
)
SELECT * EXCLUDE (gas), try_cast(gas AS BIGINT) AS found_gas,
       coalesce(transaction_count <> found_transactions, false) AS count_differs,
       coalesce(gas_used <> gas, false) AS gas_differs
FROM found WHERE count_differs OR gas_differs
