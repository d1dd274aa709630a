WITH batch AS (
    SELECT DISTINCT clean, spelling, broken_rules
    FROM clean_transactions WHERE year(partition_date) = 2026
)
SELECT clean.* FROM batch WHERE NOT EXISTS (FROM batch WHERE broken_rules <> '')
