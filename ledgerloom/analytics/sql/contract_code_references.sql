WITH spellings AS (
    SELECT DISTINCT address,
           translate(address, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM contract_rows
),
pushed AS (
    SELECT code, '0x' || substr(code, place + 2, 40) AS target
    FROM instructions JOIN code_texts USING (code_id) WHERE opcode = 115
)
SELECT *, count(*) OVER (PARTITION BY target) AS target_referrers
FROM (SELECT DISTINCT lowered AS address, target
      FROM pushed JOIN deployments USING (code) JOIN spellings USING (address)
      WHERE length(target) = 42 AND target IN (SELECT lowered FROM spellings))
