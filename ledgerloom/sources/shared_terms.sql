-- Terms that the SQL statements of all jobs may use. Each is evaluated only where it is named.
WITH RECURSIVE

-- The date texts that name a day of the calendar.
real_days AS (
    SELECT date, try_cast(date AS DATE) AS partition_date
    FROM (SELECT date FROM raw_blocks UNION SELECT date FROM raw_transactions
          UNION SELECT date FROM raw_contracts UNION SELECT date FROM text_blocks
          UNION SELECT date FROM text_transactions)
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
      AND try_cast(date AS DATE) IS NOT NULL
),

-- Deliveries whose text has lost its outer spaces.
block_rows AS (
    SELECT * REPLACE (trim(hash, ' ') AS hash, trim(miner, ' ') AS miner,
                      trim(parent_hash, ' ') AS parent_hash, trim(date, ' ') AS date)
    FROM raw_blocks
),
transaction_rows AS (
    SELECT * REPLACE (trim(hash, ' ') AS hash, trim(from_address, ' ') AS from_address,
                      trim(to_address, ' ') AS to_address, trim(block_hash, ' ') AS block_hash,
                      trim(receipt_contract_address, ' ') AS receipt_contract_address,
                      trim(date, ' ') AS date)
    FROM raw_transactions
),
contract_rows AS (
    SELECT * REPLACE (trim(address, ' ') AS address, trim(bytecode, ' ') AS bytecode,
                      trim(date, ' ') AS date)
    FROM raw_contracts
),

-- Entities, each column taking the greatest value of their deliveries.
blocks AS (
    SELECT hash, max(COLUMNS(* EXCLUDE (hash))) FROM block_rows WHERE hash IS NOT NULL GROUP BY hash
),
transactions AS (
    SELECT hash, max(COLUMNS(* EXCLUDE (hash)))
    FROM transaction_rows WHERE hash IS NOT NULL GROUP BY hash
),
inclusions AS (
    SELECT hash, block_hash, max(COLUMNS(* EXCLUDE (hash, block_hash)))
    FROM transaction_rows WHERE hash IS NOT NULL AND block_hash IS NOT NULL
    GROUP BY hash, block_hash
),
transfers AS (
    SELECT * FROM transactions
    WHERE receipt_status = 1 AND isfinite(value) AND value > 0 AND from_address <> to_address
),
miners AS (SELECT DISTINCT miner FROM block_rows WHERE miner IS NOT NULL),
deployments AS (
    SELECT *, lower(bytecode) AS code FROM contract_rows
    WHERE address IS NOT NULL AND regexp_full_match(bytecode, '0x([0-9a-fA-F]{2})+')
),
sightings AS (
    SELECT number, hash, min(last_modified) AS first_seen
    FROM block_rows WHERE number IS NOT NULL AND hash IS NOT NULL GROUP BY number, hash
),

-- The place of each instruction in each distinct code's text, found by stepping over operands.
code_texts AS (SELECT DISTINCT sha256(code) AS code_id, code FROM deployments),
code_bytes AS (
    SELECT code_id, unnest(range(3, length(code), 2)) AS place,
           ('0x' || unnest(regexp_extract_all(code[3:], '..')))::INTEGER AS opcode
    FROM code_texts
),
instructions AS (
    SELECT * FROM code_bytes WHERE place = 3
    UNION ALL
    SELECT b.* FROM instructions i JOIN code_bytes b ON b.code_id = i.code_id
     AND b.place = i.place + 2 + CASE WHEN i.opcode BETWEEN 96 AND 127 THEN 2 * (i.opcode - 95) ELSE 0 END
),

-- The rows that the three basic loads take, distinct as delivered within each date.
clean_blocks AS (
    SELECT date, partition_date, number, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner,
           difficulty, total_difficulty, size, gas_limit, gas_used, base_fee_per_gas,
           transaction_count,
           CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(timestamp * 1000000) END AS timestamp,
           concat_ws(',', CASE WHEN transaction_count < 0 THEN 'transaction_count' END,
                          CASE WHEN gas_used > gas_limit THEN 'gas_used' END,
                          CASE WHEN base_fee_per_gas > gas_used THEN 'base_fee_per_gas' END
           ) AS broken_rules,
           copies
    FROM (SELECT * EXCLUDE (parent_hash, last_modified), count(*) AS copies
          FROM raw_blocks GROUP BY ALL)
    LEFT JOIN real_days USING (date)
),
distinct_transactions AS (
    SELECT * EXCLUDE (block_number, transaction_index, block_timestamp, last_modified),
           count(*) AS copies, min(last_modified) AS first_delivered,
           max(last_modified) AS last_modified
    FROM raw_transactions GROUP BY ALL
),
clean_transactions AS (
    SELECT date, partition_date, copies, first_delivered, last_modified,
           struct_pack(
               hash := trim(hash, ' '), num_sender_prior_transactions := nonce,
               from_address := trim(from_address, ' '), to_address := trim(to_address, ' '),
               value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas,
               transaction_type, receipt_status,
               receipt_contract_address := trim(receipt_contract_address, ' '),
               block_hash := trim(block_hash, ' ')
           ) AS clean,
           concat_ws(',', CASE WHEN nonce < 0 THEN 'nonce' END,
                          CASE WHEN value <= 0 THEN 'value' END,
                          CASE WHEN max_fee_per_gas < max_priority_fee_per_gas
                               THEN 'max_fee_per_gas' END
           ) AS broken_rules,
           (hash, from_address, to_address, receipt_contract_address, block_hash) AS spelling
    FROM distinct_transactions LEFT JOIN real_days USING (date)
),
clean_contracts AS (
    SELECT partition_date, trim(address, ' ') AS address, trim(bytecode, ' ') AS bytecode, copies,
           (address, bytecode) AS spelling
    FROM (SELECT date, address, bytecode, count(*) AS copies FROM raw_contracts GROUP BY ALL)
    LEFT JOIN real_days USING (date)
),

-- The fee percentage of each combination of its inputs, rounded half up on its shortest digits.
fee_percents AS (
    SELECT * EXCLUDE (percent),
           coalesce(round(try_cast(percent::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, percent)
               AS min_transaction_fee_percent
    FROM (SELECT DISTINCT base_fee_per_gas, transaction_count, gas_used,
                 base_fee_per_gas::DOUBLE * transaction_count / nullif(gas_used, 0) * 100 AS percent
          FROM (FROM raw_blocks UNION ALL BY NAME FROM blocks))
),
enriched_blocks AS (
    SELECT b.* EXCLUDE (date, copies), min_transaction_fee_percent
    FROM clean_blocks b LEFT JOIN fee_percents USING (base_fee_per_gas, transaction_count, gas_used)
),

-- The distinct rows of the text exports: `text` as delivered, beside what each cell reads as.
read_text_blocks AS (
    SELECT * REPLACE (CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
                           THEN make_timestamp(timestamp * 1000000) END AS timestamp)
    FROM (
        SELECT t AS text, copies, partition_date, trim(hash, ' ') AS hash, trim(miner, ' ') AS miner,
               try_cast(regexp_extract(
                   COLUMNS('^(number|size|gas_.*|base_fee_per_gas|transaction_count|timestamp)$'),
                   '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS "\0",
               try_cast(regexp_extract(
                   COLUMNS('.*difficulty'),
                   '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity) *$', 1
               ) AS DOUBLE) AS "\0"
        FROM (SELECT *, count(*) AS copies FROM text_blocks GROUP BY ALL) t
        LEFT JOIN real_days USING (date)
    )
),
read_text_transactions AS (
    SELECT t AS text, copies, partition_date, trim(COLUMNS('.*(hash|address)'), ' ') AS "\0",
           try_cast(regexp_extract(
               COLUMNS('^(nonce|.*gas.*|transaction_type|receipt_status)$'), '^ *([+-]?[0-9]+) *$', 1
           ) AS BIGINT) AS "\0",
           try_cast(regexp_extract(
               value, '^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity) *$', 1
           ) AS DOUBLE) AS value
    FROM (SELECT *, count(*) AS copies FROM text_transactions GROUP BY ALL) t
    LEFT JOIN real_days USING (date)
)
