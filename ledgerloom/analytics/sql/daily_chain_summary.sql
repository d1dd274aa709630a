WITH b AS (SELECT date, count(*) AS blocks FROM blocks GROUP BY date),
t AS (
    SELECT date, count(*) AS transactions, count(*) FILTER (receipt_status = 0) AS failed,
           count(DISTINCT from_address) AS senders,
           sum(value) FILTER (receipt_status = 1 AND isfinite(value) AND value > 0) AS value_moved,
           sum(gas_price::HUGEINT * receipt_gas_used)::DECIMAL(38, 0) AS fees_wei
    FROM transactions GROUP BY date
),
c AS (
    SELECT date, count(*) AS new_contracts
    FROM (SELECT min(date) AS date FROM contract_rows WHERE address IS NOT NULL GROUP BY address)
    GROUP BY date
)
SELECT date, coalesce(COLUMNS(* EXCLUDE (date)), 0)
FROM (FROM b FULL JOIN t USING (date) FULL JOIN c USING (date))
