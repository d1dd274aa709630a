WITH flows AS (
    SELECT to_address AS address, date, value AS came, 0 AS went FROM transfers
    UNION ALL SELECT from_address, date, 0, value FROM transfers
)
SELECT address, date, sum(came) AS value_in, sum(went) AS value_out,
       sum(sum(came)) OVER so_far AS total_in, sum(sum(went)) OVER so_far AS total_out
FROM flows GROUP BY address, date WINDOW so_far AS (PARTITION BY address ORDER BY date)
