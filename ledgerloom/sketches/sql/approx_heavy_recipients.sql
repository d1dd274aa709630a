SELECT to_address, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM transaction_rows WHERE to_address IS NOT NULL GROUP BY to_address
QUALIFY estimated_rows * 200 >= total_rows
