WITH batch AS (SELECT * FROM enriched_blocks WHERE year(partition_date) = 2026)
SELECT * EXCLUDE (broken_rules) FROM batch
WHERE NOT EXISTS (FROM batch WHERE broken_rules <> '')
