WITH in_time AS (
    SELECT DISTINCT hash, block_timestamp, gas_price FROM transaction_rows
    WHERE hash IS NOT NULL AND gas_price IS NOT NULL
      AND block_timestamp BETWEEN -62135596800 AND 253402300799
      AND epoch_us(last_modified) <= (block_timestamp::HUGEINT + 3600) * 1000000
)
SELECT make_timestamp((floor(block_timestamp / 900)::BIGINT - back) * 900000000) AS window_start,
       count(*) AS transactions, min(gas_price) AS min_price, max(gas_price) AS max_price,
       avg(gas_price) AS mean_price
FROM (SELECT *, unnest(range(4)) AS back FROM in_time) GROUP BY window_start
