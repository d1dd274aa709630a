SELECT date_trunc('hour', make_timestamp(epoch_us(last_modified))) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (nonce < 0) AS negative_num_sender_prior_transactions,
       count(*) FILTER (value <= 0) AS non_positive_value_violations,
       count(*) FILTER (max_fee_per_gas < max_priority_fee_per_gas)
           AS priority_fee_exceeds_total_fee_violations,
       count(*) FILTER (nonce < 0 OR value <= 0 OR max_fee_per_gas < max_priority_fee_per_gas) > 0
           AS alert
FROM raw_transactions GROUP BY hour_start
