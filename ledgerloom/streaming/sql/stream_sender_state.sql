SELECT from_address, max(nonce) AS last_nonce,
       last(hash ORDER BY nonce, last_modified, hash) AS last_hash,
       min(block_timestamp) AS first_time, max(block_timestamp) AS last_time
FROM transaction_rows WHERE from_address IS NOT NULL AND hash IS NOT NULL AND nonce >= 0
GROUP BY from_address
