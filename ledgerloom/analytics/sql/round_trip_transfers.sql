SELECT t.hash, t.from_address, t.to_address, t.value, r.hash AS return_hash, r.value AS return_value,
       r.block_timestamp - t.block_timestamp AS seconds_between
FROM transfers t JOIN transfers r ON r.from_address = t.to_address AND r.to_address = t.from_address
WHERE r.block_timestamp::HUGEINT - t.block_timestamp BETWEEN 1 AND 86400
QUALIFY row_number() OVER (PARTITION BY t.hash ORDER BY r.block_timestamp, r.hash) = 1
