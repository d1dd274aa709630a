WITH first_export AS (SELECT *, 'raw' AS source FROM clean_blocks WHERE partition_date IS NOT NULL),
second_export AS (
    SELECT *, 'text' AS source FROM read_text_blocks ANTI JOIN first_export USING (number)
    WHERE partition_date IS NOT NULL AND number IS NOT NULL
)
SELECT partition_date, number, hash, gas_limit, gas_used, base_fee_per_gas, transaction_count, source,
       CASE WHEN transaction_count < 0 OR gas_used > gas_limit THEN 'quarantine'
            WHEN base_fee_per_gas > gas_used THEN 'released'
            ELSE 'loaded' END AS outcome
FROM (FROM first_export UNION ALL BY NAME FROM second_export)
