WITH pauses AS (
    SELECT *, block_timestamp::HUGEINT
              - lag(block_timestamp) OVER (PARTITION BY from_address ORDER BY block_timestamp) AS pause
    FROM transactions WHERE from_address IS NOT NULL AND block_timestamp IS NOT NULL
)
SELECT from_address, min(block_timestamp) AS start_time, max(block_timestamp) AS end_time,
       count(*) AS transactions, count(*) FILTER (receipt_status = 0) AS failed,
       count(DISTINCT to_address) AS recipients
FROM (SELECT *, count(*) FILTER (pause > 21600)
                    OVER (PARTITION BY from_address ORDER BY block_timestamp) AS session
      FROM pauses)
GROUP BY from_address, session
