WITH declared AS (
    SELECT hash, max(transaction_count) AS expected, min(last_modified) AS arrived
    FROM block_rows WHERE hash IS NOT NULL GROUP BY hash
),
contents AS (
    SELECT block_hash AS hash, list(arrived ORDER BY arrived) AS arrivals
    FROM (SELECT block_hash, min(last_modified) AS arrived
          FROM transaction_rows WHERE hash IS NOT NULL GROUP BY block_hash, hash)
    GROUP BY block_hash
)
SELECT hash, expected, coalesce(len(arrivals), 0) AS received,
       coalesce(expected BETWEEN 0 AND received, false) AS complete,
       CASE WHEN complete THEN greatest(arrived, arrivals[expected]) END AS complete_at
FROM declared LEFT JOIN contents USING (hash)
