SELECT date, to_address AS address, count(DISTINCT hash) AS calls,
       count(DISTINCT hash) FILTER (receipt_status = 0) AS failed_calls
FROM transaction_rows
WHERE hash IS NOT NULL AND to_address IN (SELECT c.address FROM contract_rows c)
GROUP BY date, to_address
