WITH RECURSIVE timed AS (FROM transfers WHERE block_timestamp IS NOT NULL),
fundings AS (
    SELECT to_address AS address, from_address AS funder, block_timestamp AS funded_at FROM timed
    QUALIFY row_number() OVER (PARTITION BY to_address ORDER BY block_timestamp, hash) = 1
),
links AS (
    SELECT a.address, own.funder,
           own.funder IS NOT NULL AND coalesce(theirs.funded_at < own.funded_at, true) AS linked
    FROM (SELECT from_address AS address FROM timed UNION SELECT to_address FROM timed) a
    LEFT JOIN fundings own ON own.address = a.address
    LEFT JOIN fundings theirs ON theirs.address = own.funder
),
families AS (
    SELECT address, funder, address AS root, 0 AS depth FROM links WHERE NOT linked
    UNION ALL
    SELECT l.address, l.funder, root, depth + 1
    FROM families f JOIN links l ON l.funder = f.address WHERE linked
)
SELECT *, count(*) OVER (PARTITION BY root) AS family_size FROM families
