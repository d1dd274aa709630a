WITH earned AS (
    SELECT b.date, miner, count(DISTINCT b.hash) AS blocks,
           sum((gas_price::HUGEINT - base_fee_per_gas) * receipt_gas_used) AS tips
    FROM blocks b LEFT JOIN inclusions i ON i.block_hash = b.hash
    WHERE miner IS NOT NULL GROUP BY ALL
)
SELECT date, miner, blocks, blocks / sum(blocks) OVER (PARTITION BY date) AS block_share,
       coalesce(tips, 0)::DECIMAL(38, 0) AS tips_wei,
       (rank() OVER (PARTITION BY date ORDER BY blocks DESC))::INTEGER AS miner_rank
FROM earned
