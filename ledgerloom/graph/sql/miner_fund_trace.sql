WITH RECURSIVE paths AS (
    SELECT to_address AS address, 1 AS hops, block_timestamp AS arrived FROM transfers
    WHERE block_timestamp IS NOT NULL AND from_address IN (FROM miners)
    UNION
    SELECT to_address, hops + 1, block_timestamp
    FROM paths JOIN transfers ON from_address = address AND block_timestamp > arrived WHERE hops < 4
)
SELECT address, min(hops) AS hops, min(arrived) AS earliest_time
FROM paths WHERE address NOT IN (FROM miners) GROUP BY address
