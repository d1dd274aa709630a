WITH tips AS (
    SELECT block_hash, greatest(gas_price - base_fee_per_gas, 0) AS tip,
           sum(receipt_gas_used) OVER (PARTITION BY block_hash ORDER BY tip) AS held,
           sum(receipt_gas_used) OVER (PARTITION BY block_hash) AS total
    FROM inclusions i JOIN blocks b ON b.hash = i.block_hash
    WHERE gas_price >= 0 AND receipt_gas_used > 0 AND base_fee_per_gas >= 0
)
SELECT block_hash, count(*) AS transactions,
       min(tip) FILTER (held * 100 >= total * 10) AS tip_p10,
       min(tip) FILTER (held * 100 >= total * 50) AS tip_p50,
       min(tip) FILTER (held * 100 >= total * 90) AS tip_p90
FROM tips GROUP BY block_hash
