SELECT i.hash, block_hash, gas_price, base_fee_per_gas,
       CASE WHEN max_fee_per_gas IS NOT NULL AND max_priority_fee_per_gas IS NOT NULL
            THEN least(max_fee_per_gas, base_fee_per_gas::HUGEINT + max_priority_fee_per_gas)
       END::DECIMAL(38, 0) AS expected_price,
       CASE WHEN gas_price < base_fee_per_gas THEN 'below_base_fee'
            WHEN gas_price <> expected_price THEN 'price_mismatch' END AS problem
FROM inclusions i JOIN blocks b ON b.hash = i.block_hash
WHERE base_fee_per_gas IS NOT NULL AND problem IS NOT NULL
