SELECT i.hash, block_hash, i.date, from_address, to_address, miner,
       (gas_price::HUGEINT * receipt_gas_used)::DECIMAL(38, 0) AS fee_wei,
       (base_fee_per_gas::HUGEINT * receipt_gas_used)::DECIMAL(38, 0) AS burned_wei,
       fee_wei - burned_wei AS tip_wei
FROM inclusions i LEFT JOIN blocks b ON b.hash = i.block_hash
