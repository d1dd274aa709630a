WITH roles AS (
    SELECT *, from_address AS address, to_address AS other, true AS sends FROM transactions
    UNION ALL SELECT *, to_address, from_address, false FROM transactions
)
SELECT address, count(*) FILTER (sends) AS sent, count(*) FILTER (NOT sends) AS received,
       coalesce(sum(moved) FILTER (sends), 0) AS value_sent,
       coalesce(sum(moved) FILTER (NOT sends), 0) AS value_received,
       coalesce(sum(gas_price::HUGEINT * receipt_gas_used) FILTER (sends), 0)::DECIMAL(38, 0) AS fees_wei,
       count(DISTINCT other) FILTER (other <> address) AS counterparties,
       min(date) AS first_date, max(date) AS last_date,
       coalesce(address IN (SELECT address FROM contract_rows), false) AS is_contract
FROM (SELECT *, if(receipt_status = 1 AND isfinite(value) AND value > 0, value, NULL) AS moved FROM roles)
WHERE address IS NOT NULL GROUP BY address
