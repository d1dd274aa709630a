WITH favourites AS (
    SELECT to_address AS address, from_address AS top_caller
    FROM transactions WHERE from_address IS NOT NULL GROUP BY to_address, from_address
    QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY count(*) DESC, from_address) = 1
)
SELECT address, count(hash) AS calls, count(DISTINCT from_address) AS callers,
       try_cast(coalesce(sum(receipt_gas_used), 0) AS BIGINT) AS gas_used,
       avg((receipt_status = 0)::INTEGER) FILTER (receipt_status IN (0, 1)) AS failure_rate,
       top_caller, max(date) AS last_call_date
FROM (SELECT DISTINCT address FROM contract_rows WHERE address IS NOT NULL)
LEFT JOIN favourites USING (address) LEFT JOIN transactions ON to_address = address
GROUP BY address, top_caller
