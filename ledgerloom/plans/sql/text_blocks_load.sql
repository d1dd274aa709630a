SELECT partition_date, number, hash, miner, difficulty, total_difficulty, size, gas_limit, gas_used,
       base_fee_per_gas, transaction_count, timestamp,
       concat_ws(',',
           if(text.base_fee_per_gas NOTNULL AND base_fee_per_gas ISNULL, 'base_fee_per_gas', NULL),
           if(text.date NOTNULL AND partition_date ISNULL, 'date', NULL),
           if(text.difficulty NOTNULL AND difficulty ISNULL, 'difficulty', NULL),
           if(text.gas_limit NOTNULL AND gas_limit ISNULL, 'gas_limit', NULL),
           if(text.gas_used NOTNULL AND gas_used ISNULL, 'gas_used', NULL),
           if(text.number NOTNULL AND number ISNULL, 'number', NULL),
           if(text.size NOTNULL AND size ISNULL, 'size', NULL),
           if(text.timestamp NOTNULL AND timestamp ISNULL, 'timestamp', NULL),
           if(text.total_difficulty NOTNULL AND total_difficulty ISNULL, 'total_difficulty', NULL),
           if(text.transaction_count NOTNULL AND transaction_count ISNULL, 'transaction_count', NULL)
       ) AS bad_columns,
       if(bad_columns <> '' OR transaction_count < 0 OR gas_used > gas_limit
          OR base_fee_per_gas > gas_used, 'quarantine', 'loaded') AS destination
FROM read_text_blocks
