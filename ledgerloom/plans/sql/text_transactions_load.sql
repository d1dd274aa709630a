WITH parts AS (
    SELECT *, part.whole || part.fraction AS digits,
           length(part.whole) + if(part.exponent = '', 0, try_cast(part.exponent AS SMALLINT)) AS point
    FROM (SELECT *, regexp_extract(text.value,
                                   '^ *([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))? *$',
                                   ['sign', 'whole', 'fraction', 'exponent']) AS part
          FROM read_text_transactions)
),
amounts AS (
    SELECT *, try_cast(CASE
               WHEN regexp_full_match(digits, '0+') THEN '0'
               WHEN digits <> '' AND point > 0 AND regexp_full_match(digits[point + 1:], '0*')
               THEN part.sign || ltrim(rpad(digits, point::INTEGER, '0'), '0')
           END AS DECIMAL(38, 0)) AS wei
    FROM parts
)
SELECT partition_date, hash, nonce AS num_sender_prior_transactions, from_address, to_address,
       wei AS value, gas, gas_price, receipt_gas_used, max_priority_fee_per_gas, max_fee_per_gas,
       transaction_type, receipt_status, receipt_contract_address, block_hash,
       concat_ws(',',
           if(text.date NOTNULL AND partition_date ISNULL, 'date', NULL),
           if(text.gas NOTNULL AND gas ISNULL, 'gas', NULL),
           if(text.gas_price NOTNULL AND gas_price ISNULL, 'gas_price', NULL),
           if(text.max_fee_per_gas NOTNULL AND max_fee_per_gas ISNULL, 'max_fee_per_gas', NULL),
           if(text.max_priority_fee_per_gas NOTNULL AND max_priority_fee_per_gas ISNULL,
              'max_priority_fee_per_gas', NULL),
           if(text.nonce NOTNULL AND nonce ISNULL, 'nonce', NULL),
           if(text.receipt_gas_used NOTNULL AND receipt_gas_used ISNULL, 'receipt_gas_used', NULL),
           if(text.receipt_status NOTNULL AND receipt_status ISNULL, 'receipt_status', NULL),
           if(text.transaction_type NOTNULL AND transaction_type ISNULL, 'transaction_type', NULL),
           if(text.value NOTNULL AND wei ISNULL, 'value', NULL)
       ) AS bad_columns,
       if(bad_columns <> '' OR nonce < 0 OR wei <= 0 OR max_fee_per_gas < max_priority_fee_per_gas,
          'quarantine', 'loaded') AS destination
FROM amounts
