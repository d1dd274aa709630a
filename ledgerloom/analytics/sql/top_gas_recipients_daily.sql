SELECT date, (row_number() OVER (PARTITION BY date ORDER BY gas DESC, to_address))::INTEGER AS position,
       to_address, try_cast(gas AS BIGINT) AS gas_used, transactions,
       gas / sum(gas) OVER (PARTITION BY date) AS gas_share
FROM (SELECT date, to_address, sum(receipt_gas_used) AS gas, count(*) AS transactions
      FROM transactions WHERE to_address IS NOT NULL AND receipt_gas_used > 0 GROUP BY ALL)
QUALIFY position <= 10
