WITH rivals AS (
    SELECT *, (SELECT count(*) FROM inclusions i WHERE i.block_hash = s.hash) AS size,
           row_number() OVER (PARTITION BY number ORDER BY first_seen DESC, hash DESC) AS place
    FROM sightings s
)
SELECT number, hash, first_seen, count(*) OVER height - 1 AS replaced_blocks,
       size AS kept_transactions, (sum(size) OVER height - size)::BIGINT AS removed_transactions
FROM rivals WINDOW height AS (PARTITION BY number) QUALIFY place = 1
