-- uses: holder_legs
WITH daily AS (
    SELECT chain_id, token, day, count(*) AS transfer_count,
           ifnull(sum(amount) FILTER (from_address = '0x' || repeat('0', 40)), 0) AS minted,
           ifnull(sum(amount) FILTER (to_address = '0x' || repeat('0', 40)), 0) AS burned
    FROM numeric_transfers
    GROUP BY ALL
), holdings AS (
    SELECT d.chain_id, d.token, d.day, l.holder
    FROM daily d JOIN holder_legs l ON l.chain_id = d.chain_id AND l.token = d.token AND l.day <= d.day
    GROUP BY ALL
    HAVING sum(l.change) > 0
)
SELECT daily.*, sum(minted - burned) OVER (PARTITION BY chain_id, token ORDER BY day) AS supply,
       ifnull(holders, 0) AS holders
FROM daily LEFT JOIN (SELECT chain_id, token, day, count(*) AS holders FROM holdings GROUP BY ALL)
    USING (chain_id, token, day)
