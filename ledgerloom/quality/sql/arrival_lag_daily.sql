WITH lags AS (
    SELECT date, floor(epoch(last_modified))::HUGEINT - block_timestamp AS lag,
           CASE WHEN block_timestamp BETWEEN -62135596800 AND 253402300799
                THEN strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m-%d') END AS block_day
    FROM raw_transactions WHERE block_timestamp IS NOT NULL
)
SELECT date, count(*) AS deliveries, count(*) FILTER (lag > 3600) AS late_deliveries,
       count(*) FILTER (block_day IS DISTINCT FROM date) AS misfiled,
       list(lag ORDER BY lag)[(count(*) + 1) // 2]::BIGINT AS median_lag,
       list(lag ORDER BY lag)[(99 * count(*) + 99) // 100]::BIGINT AS p99_lag,
       max(lag)::BIGINT AS max_lag
FROM lags GROUP BY date
