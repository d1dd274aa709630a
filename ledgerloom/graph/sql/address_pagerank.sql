WITH RECURSIVE edges AS (
    SELECT DISTINCT from_address AS src, to_address AS dst
    FROM transaction_rows WHERE from_address <> to_address
),
vertices AS (
    SELECT address, sum(came)::BIGINT AS in_degree, sum(1 - came)::BIGINT AS out_degree,
           count(*) OVER () AS n
    FROM (SELECT src AS address, 0 AS came FROM edges UNION ALL SELECT dst, 1 FROM edges)
    GROUP BY address
),
ranks AS (
    SELECT 0 AS step, address, 1 / n AS score, out_degree FROM vertices
    UNION ALL
    SELECT step + 1, address,
           0.15 / n + 0.85 * (coalesce(passed, 0) + sum(if(r.out_degree = 0, score, 0)) OVER () / n),
           r.out_degree
    FROM ranks r JOIN vertices USING (address)
    LEFT JOIN (SELECT dst AS address, sum(score / out_degree) AS passed
               FROM ranks JOIN edges ON src = ranks.address GROUP BY dst) USING (address)
    WHERE step < 20
)
SELECT address, score, in_degree, vertices.out_degree
FROM ranks JOIN vertices USING (address) WHERE step = 20
