SELECT *, CASE WHEN block_hash IS NULL THEN 'no_block_hash'
               WHEN block_number IN (SELECT number FROM raw_blocks) THEN 'other_block_at_height'
               ELSE 'block_missing' END AS reason
FROM (SELECT hash, block_hash, max(block_number) AS block_number, min(last_modified) AS first_delivered
      FROM transaction_rows WHERE hash IS NOT NULL GROUP BY hash, block_hash) t
WHERE NOT EXISTS (FROM block_rows b WHERE b.hash = t.block_hash)
