SELECT number + 1 AS first_missing, following - 1 AS last_missing,
       try_cast(following::HUGEINT - number - 1 AS BIGINT) AS missing_blocks
FROM (SELECT number, lead(number) OVER (ORDER BY number) AS following
      FROM raw_blocks WHERE number IS NOT NULL)
WHERE following::HUGEINT - number > 1
