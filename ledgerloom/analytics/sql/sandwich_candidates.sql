WITH slots AS (
    SELECT *, transaction_index::HUGEINT AS place FROM inclusions WHERE transaction_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY block_hash, transaction_index ORDER BY hash) = 1
)
SELECT v.block_hash, v.transaction_index, v.to_address, f.from_address AS attacker,
       v.from_address AS victim, f.hash AS front_hash, v.hash AS victim_hash, b.hash AS back_hash
FROM slots v
JOIN slots f ON f.block_hash = v.block_hash AND f.place = v.place - 1 AND f.to_address = v.to_address
JOIN slots b ON b.block_hash = v.block_hash AND b.place = v.place + 1 AND b.to_address = v.to_address
WHERE f.from_address = b.from_address AND f.from_address <> v.from_address
