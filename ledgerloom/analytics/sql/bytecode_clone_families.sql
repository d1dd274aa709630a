SELECT sha256(code) AS code_sha256, (length(code) // 2 - 1)::INTEGER AS code_bytes,
       count(DISTINCT address) AS contracts, min(date) AS first_date, max(date) AS last_date,
       first(address ORDER BY block_number NULLS LAST, address) AS first_address
FROM deployments GROUP BY code HAVING contracts > 1
