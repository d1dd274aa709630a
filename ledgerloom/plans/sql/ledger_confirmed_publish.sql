WITH RECURSIVE buried AS (
    SELECT hash, number, parent_hash, 0 AS depth FROM blocks
    UNION
    SELECT b.hash, b.number, b.parent_hash, depth + 1
    FROM buried child JOIN blocks b ON child.parent_hash = b.hash AND child.number = b.number::HUGEINT + 1
    WHERE depth < 6
),
counted AS (
    SELECT *, (SELECT count(*) FROM inclusions i WHERE i.block_hash = b.hash) AS found,
           (SELECT count(DISTINCT (address, bytecode)) FROM contract_rows
            WHERE block_number = b.number AND address IS NOT NULL AND bytecode IS NOT NULL) AS created,
           hash IN (SELECT hash FROM buried WHERE depth = 6) AS is_confirmed
    FROM blocks b
)
SELECT hash, number,
       CASE WHEN NOT is_confirmed THEN 'unconfirmed'
            WHEN transaction_count = found THEN 'published'
            ELSE 'incomplete' END AS status,
       found AS transactions, if(status = 'published', created, 0) AS contracts
FROM counted
