WITH nonces AS (
    SELECT from_address, nonce, count(DISTINCT hash) AS hashes,
           lead(nonce) OVER (PARTITION BY from_address ORDER BY nonce) - nonce - 1 AS hole
    FROM transaction_rows WHERE from_address IS NOT NULL AND hash IS NOT NULL AND nonce >= 0
    GROUP BY from_address, nonce
)
SELECT from_address, min(nonce) AS first_nonce, max(nonce) AS last_nonce,
       coalesce(sum(hole), 0)::BIGINT AS missing_nonces, count(*) FILTER (hole > 0) AS gaps,
       min(nonce) FILTER (hole > 0) + 1 AS first_missing, count(*) FILTER (hashes > 1) AS reused_nonces
FROM nonces GROUP BY from_address HAVING missing_nonces > 0 OR reused_nonces > 0
