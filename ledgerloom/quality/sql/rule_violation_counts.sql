WITH b AS (SELECT * FROM clean_blocks),
t AS (SELECT clean.* FROM (SELECT DISTINCT clean, spelling FROM clean_transactions)),
verdicts AS (
    SELECT 'blocks' AS table_name, 'transaction_count_violations' AS rule,
           list(transaction_count < 0) AS broken FROM b
    UNION ALL SELECT 'blocks', 'gas_used_exceeds_limit_violations', list(gas_used > gas_limit) FROM b
    UNION ALL SELECT 'blocks', 'base_fee_exceeds_gas_used_violations',
                     list(base_fee_per_gas > gas_used) FROM b
    UNION ALL SELECT 'transactions', 'negative_num_sender_prior_transactions',
                     list(num_sender_prior_transactions < 0) FROM t
    UNION ALL SELECT 'transactions', 'non_positive_value_violations', list(value <= 0) FROM t
    UNION ALL SELECT 'transactions', 'priority_fee_exceeds_total_fee_violations',
                     list(max_fee_per_gas < max_priority_fee_per_gas) FROM t
)
SELECT table_name, rule, coalesce(len(broken), 0) AS rows_checked,
       coalesce(list_sum(broken), 0)::BIGINT AS violations,
       rows_checked - coalesce(list_count(broken), 0) AS undecided
FROM verdicts
