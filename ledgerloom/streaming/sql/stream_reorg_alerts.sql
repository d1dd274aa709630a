SELECT number, hash, lag(hash) OVER height AS replaced_hash, first_seen AS detected_at,
       (row_number() OVER height)::INTEGER AS rival_number
FROM sightings WINDOW height AS (PARTITION BY number ORDER BY first_seen, hash)
QUALIFY rival_number > 1
