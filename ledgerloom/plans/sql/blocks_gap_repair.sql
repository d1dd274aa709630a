SELECT number, hash, miner, gas_used, transaction_count, timestamp
FROM read_text_blocks ANTI JOIN raw_blocks USING (number)
WHERE number IS NOT NULL AND hash IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY number
    ORDER BY hash DESC, miner DESC, gas_used DESC, transaction_count DESC, timestamp DESC
) = 1
