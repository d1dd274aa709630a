SELECT opcode, sum(uses)::BIGINT AS occurrences, count(DISTINCT address) AS contracts,
       count(DISTINCT code_id) AS codes
FROM (SELECT code_id, opcode, count(*) AS uses FROM instructions GROUP BY ALL)
JOIN (SELECT DISTINCT address, sha256(code) AS code_id FROM deployments) USING (code_id)
GROUP BY opcode
