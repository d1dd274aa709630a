SELECT partition_date, clean.* FROM clean_transactions
WHERE partition_date BETWEEN '2026-01-15' AND '2026-01-20'
   OR partition_date IS NOT NULL AND first_delivered < TIMESTAMPTZ '2026-01-15 12:00:00+00'
