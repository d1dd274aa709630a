SELECT partition_date, count(*) AS source_rows,
       count(*) FILTER (first_delivered < TIMESTAMPTZ '2026-01-15 12:00:00+00') AS stored_rows,
       CASE stored_rows WHEN 0 THEN 'not_loaded' WHEN source_rows THEN 'current' ELSE 'stale' END AS status
FROM clean_transactions WHERE partition_date IS NOT NULL GROUP BY partition_date
