WITH texts AS (SELECT COLUMNS('hash|address') FROM raw_transactions),
numbers AS (SELECT COLUMNS('nonce|value|gas|transaction_type|receipt_status') FROM raw_transactions),
profiles AS (
    UNPIVOT (SELECT {total_rows: count(*), null_rows: count(*) - count(COLUMNS(*)),
                     distinct_values: count(DISTINCT COLUMNS(*)),
                     lowest: min(length(COLUMNS(*)))::DOUBLE, highest: max(length(COLUMNS(*)))::DOUBLE}
             FROM texts) ON COLUMNS(*) INTO NAME column_name VALUE profile
),
number_profiles AS (
    UNPIVOT (SELECT {total_rows: count(*), null_rows: count(*) - count(COLUMNS(*)),
                     distinct_values: count(DISTINCT COLUMNS(*)),
                     lowest: min(if(isfinite(COLUMNS(*)::DOUBLE), COLUMNS(*)::DOUBLE, NULL)),
                     highest: max(if(isfinite(COLUMNS(*)::DOUBLE), COLUMNS(*)::DOUBLE, NULL))}
             FROM numbers) ON COLUMNS(*) INTO NAME column_name VALUE profile
)
SELECT column_name, profile.* FROM (FROM profiles UNION ALL FROM number_profiles)
