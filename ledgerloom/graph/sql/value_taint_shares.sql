WITH RECURSIVE moves AS (
    SELECT from_address, to_address, value, dense_rank() OVER (ORDER BY date) AS day,
           from_address IN (FROM miners) AS from_source
    FROM transfers
),
totals AS (
    SELECT DISTINCT 0 AS day, to_address AS address, 0::DOUBLE AS received, 0::DOUBLE AS tainted
    FROM moves WHERE to_address NOT IN (FROM miners)
    UNION ALL
    SELECT t.day + 1, t.address, received + coalesce(came, 0), tainted + coalesce(came_tainted, 0)
    FROM totals t LEFT JOIN (
        SELECT to_address, sum(value) AS came,
               sum(value * if(from_source, 1, coalesce(tainted / nullif(received, 0), 0))) AS came_tainted
        FROM moves m LEFT JOIN totals sender ON sender.address = m.from_address
        WHERE m.day = (SELECT max(day) + 1 FROM totals) GROUP BY to_address
    ) ON to_address = t.address
    WHERE t.day < (SELECT max(day) FROM moves)
)
SELECT address, received AS value_received, tainted AS tainted_value, tainted / received AS taint_share
FROM totals WHERE day = (SELECT max(day) FROM moves)
