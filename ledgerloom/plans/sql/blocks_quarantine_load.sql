SELECT * EXCLUDE (broken_rules, min_transaction_fee_percent),
       if(broken_rules = '', min_transaction_fee_percent, NULL) AS min_transaction_fee_percent,
       broken_rules, if(broken_rules = '', 'loaded', 'quarantine') AS destination
FROM enriched_blocks
