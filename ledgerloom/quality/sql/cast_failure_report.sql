WITH cells AS (
    SELECT 'text_blocks' AS table_name, copies, to_json(text) AS given, to_json(t) AS understood
    FROM (SELECT *, partition_date AS date FROM read_text_blocks) t
    UNION ALL
    SELECT 'text_transactions', copies, to_json(text), to_json(t)
    FROM (SELECT *, partition_date AS date FROM read_text_transactions) t
),
converted AS (
    SELECT 'text_blocks' AS table_name, column_name FROM (DESCRIBE text_blocks)
    UNION ALL SELECT 'text_transactions', column_name FROM (DESCRIBE text_transactions)
),
judged AS (
    SELECT table_name, column_name, copies, given ->> column_name AS cell,
           (understood ->> column_name) IS NOT NULL AS is_read
    FROM converted LEFT JOIN cells USING (table_name)
    WHERE NOT regexp_matches(column_name, 'hash|address|miner')
)
SELECT table_name, column_name,
       CASE WHEN column_name IN ('date', 'timestamp') THEN column_name
            WHEN column_name IN ('difficulty', 'total_difficulty', 'value') THEN 'double'
            ELSE 'bigint' END AS target_type,
       coalesce(sum(copies) FILTER (is_read), 0)::BIGINT AS readable,
       coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS nulls,
       coalesce(sum(copies) FILTER (cell IS NOT NULL AND NOT is_read), 0)::BIGINT AS unreadable,
       min(cell) FILTER (NOT is_read) AS example
FROM judged GROUP BY table_name, column_name
