WITH RECURSIVE edges AS (
    SELECT from_address AS a, to_address AS b FROM transaction_rows WHERE from_address <> to_address
    UNION SELECT to_address, from_address FROM transaction_rows WHERE from_address <> to_address
),
labels (address, component) USING KEY (address) AS (
    SELECT DISTINCT a, a FROM edges
    UNION ALL
    SELECT e.b, min(changed.component)
    FROM labels changed JOIN edges e ON e.a = changed.address
    JOIN recurring.labels known ON known.address = e.b
    WHERE changed.component < known.component GROUP BY e.b
)
SELECT address, component, count(*) OVER (PARTITION BY component) AS component_size FROM labels
