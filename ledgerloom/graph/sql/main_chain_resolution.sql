WITH RECURSIVE links AS (
    SELECT b.hash, b.number, p.hash AS parent
    FROM blocks b LEFT JOIN blocks p ON p.hash = b.parent_hash AND p.number = b.number::HUGEINT - 1
    WHERE b.number IS NOT NULL
),
trees AS (
    SELECT hash, number, hash AS root_hash FROM links WHERE parent IS NULL
    UNION ALL SELECT l.hash, l.number, root_hash FROM trees t JOIN links l ON l.parent = t.hash
),
tips AS (SELECT root_hash, first(hash ORDER BY number DESC, hash) AS tip_hash FROM trees GROUP BY ALL),
main AS (
    SELECT tip_hash AS hash FROM tips
    UNION ALL SELECT parent FROM main JOIN links USING (hash) WHERE parent IS NOT NULL
),
depths AS (
    SELECT hash, 0::BIGINT AS side_depth FROM main
    UNION ALL
    SELECT l.hash, side_depth + 1 FROM depths d JOIN links l ON l.parent = d.hash
    WHERE l.hash NOT IN (FROM main)
)
SELECT hash, number, root_hash, tip_hash, side_depth = 0 AS on_main_branch, side_depth
FROM trees JOIN tips USING (root_hash) JOIN depths USING (hash)
