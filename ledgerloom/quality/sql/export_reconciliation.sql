WITH exports AS (
    SELECT 'raw' AS side, partition_date, hash, from_address, to_address, gas_price, nonce,
           receipt_gas_used, receipt_status
    FROM raw_transactions JOIN real_days USING (date)
    UNION ALL
    SELECT 'text', partition_date, hash, from_address, to_address, gas_price, nonce,
           receipt_gas_used, receipt_status
    FROM read_text_transactions
),
merged AS (
    SELECT side, hash, max(COLUMNS(* EXCLUDE (side, hash)))
    FROM (SELECT side, COLUMNS('gas|nonce|status'),
                 translate(trim(COLUMNS('.*(hash|address)'), ' '),
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS "\0"
          FROM exports WHERE partition_date BETWEEN '2025-12-28' AND '2026-01-04')
    WHERE hash IS NOT NULL GROUP BY side, hash
),
compared AS (
    SELECT hash,
           CASE WHEN t.side IS NULL THEN 'only_raw' WHEN r.side IS NULL THEN 'only_text'
                ELSE 'different' END AS status,
           concat_ws(',',
               if(r.from_address IS DISTINCT FROM t.from_address, 'from_address', NULL),
               if(r.gas_price IS DISTINCT FROM t.gas_price, 'gas_price', NULL),
               if(r.nonce IS DISTINCT FROM t.nonce, 'nonce', NULL),
               if(r.receipt_gas_used IS DISTINCT FROM t.receipt_gas_used, 'receipt_gas_used', NULL),
               if(r.receipt_status IS DISTINCT FROM t.receipt_status, 'receipt_status', NULL),
               if(r.to_address IS DISTINCT FROM t.to_address, 'to_address', NULL)) AS unequal
    FROM (FROM merged WHERE side = 'raw') r FULL JOIN (FROM merged WHERE side = 'text') t USING (hash)
)
SELECT hash, status, if(status = 'different', unequal, '') AS differing_columns
FROM compared WHERE status <> 'different' OR unequal <> ''
