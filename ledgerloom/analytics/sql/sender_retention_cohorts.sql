WITH active AS (
    SELECT DISTINCT from_address, date_trunc('week', partition_date)::DATE AS week
    FROM transaction_rows JOIN real_days USING (date) WHERE from_address IS NOT NULL
),
cohorts AS (
    SELECT from_address, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active GROUP BY from_address
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS active_senders,
       cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (from_address) GROUP BY cohort_week, weeks_later, cohort_size
