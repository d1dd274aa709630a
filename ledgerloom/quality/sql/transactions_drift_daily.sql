WITH cells AS (
    SELECT partition_date, column_name,
           CASE WHEN isfinite(number) AND number > 0 THEN log10(number) END AS logarithm,
           (number IS NULL)::INTEGER AS is_null, (number IS NOT DISTINCT FROM 0)::INTEGER AS is_zero
    FROM (SELECT partition_date,
                 COLUMNS('^(nonce|value|.*gas.*|transaction_type|receipt_status)$')::DOUBLE AS "\0"
          FROM raw_transactions JOIN real_days USING (date))
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (partition_date))))
),
weeks AS (
    SELECT d.partition_date, c.partition_date = d.partition_date AS own, c.* EXCLUDE (partition_date)
    FROM (SELECT DISTINCT partition_date FROM cells) d
    JOIN cells c ON c.partition_date BETWEEN d.partition_date - 7 AND d.partition_date
),
figures AS (
    SELECT partition_date, column_name,
           avg(logarithm) FILTER (own) AS magnitude, avg(logarithm) FILTER (NOT own) AS usual_magnitude,
           avg(is_null) FILTER (own) AS null_share, avg(is_null) FILTER (NOT own) AS usual_null_share,
           avg(is_zero) FILTER (own) AS zero_share, avg(is_zero) FILTER (NOT own) AS usual_zero_share
    FROM weeks GROUP BY partition_date, column_name
)
SELECT *, concat_ws(',', CASE WHEN abs(magnitude - usual_magnitude) > 1.5 THEN 'magnitude' END,
                         CASE WHEN abs(null_share - usual_null_share) > 0.25 THEN 'null_share' END,
                         CASE WHEN abs(zero_share - usual_zero_share) > 0.25 THEN 'zero_share' END
       ) AS drifted
FROM figures
