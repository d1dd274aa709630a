SELECT * FROM (SELECT clean.*, last_modified FROM clean_transactions)
WHERE hash IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hash
    ORDER BY last_modified DESC, block_hash DESC, from_address DESC, gas DESC, gas_price DESC,
             max_fee_per_gas DESC, max_priority_fee_per_gas DESC, num_sender_prior_transactions DESC,
             receipt_contract_address DESC, receipt_gas_used DESC, receipt_status DESC,
             to_address DESC, transaction_type DESC, value DESC
) = 1
