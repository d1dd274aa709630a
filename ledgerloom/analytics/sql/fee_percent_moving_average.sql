SELECT hash, number, min_transaction_fee_percent,
       count(min_transaction_fee_percent) OVER recent AS window_blocks,
       avg(min_transaction_fee_percent) OVER recent AS moving_average
FROM blocks LEFT JOIN fee_percents USING (base_fee_per_gas, transaction_count, gas_used)
WHERE number IS NOT NULL
WINDOW recent AS (ORDER BY number::HUGEINT RANGE BETWEEN 99 PRECEDING AND CURRENT ROW)
