SELECT grouping(month, transaction_type, receipt_status)::INTEGER AS level, month, transaction_type,
       receipt_status, count(*) AS transactions, count(DISTINCT from_address) AS senders,
       try_cast(coalesce(sum(receipt_gas_used), 0) AS BIGINT) AS gas_used,
       avg(gas_price) AS mean_gas_price
FROM (SELECT *, date[:7] AS month FROM transactions)
GROUP BY CUBE (month, transaction_type, receipt_status) HAVING count(*) > 0
