SELECT date_trunc('hour', make_timestamp(timestamp * 1000000)) AS hour_start, count(*) AS blocks,
       first(base_fee_per_gas ORDER BY timestamp, number NULLS FIRST, hash) AS open_fee,
       max(base_fee_per_gas) AS high_fee, min(base_fee_per_gas) AS low_fee,
       last(base_fee_per_gas ORDER BY timestamp, number NULLS FIRST, hash) AS close_fee,
       sum(gas_used) FILTER (gas_limit > 0)
           / sum(gas_limit) FILTER (gas_limit > 0 AND gas_used IS NOT NULL) AS utilisation
FROM blocks WHERE base_fee_per_gas > 0 AND timestamp BETWEEN -62135596800 AND 253402300799
GROUP BY hour_start
