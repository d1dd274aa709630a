SELECT clean.*, CASE WHEN delivered < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 1
                     WHEN delivered < TIMESTAMPTZ '2026-01-20 00:00:00+00' THEN 2
                     ELSE 3 END AS load_run
FROM (SELECT clean, min(first_delivered) AS delivered FROM clean_transactions GROUP BY clean)
