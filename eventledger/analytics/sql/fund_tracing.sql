-- uses: fill_events, numeric_transfers
WITH RECURSIVE paths(chain_id, address, pos, hops) AS (
    SELECT chain_id, recipient, pos, 0::BIGINT
    FROM fill_events
    WHERE attempt > 1 AND intent_id IS NOT NULL AND recipient IS NOT NULL
    UNION
    SELECT t.chain_id, t.to_address, t.pos, p.hops + 1
    FROM paths p JOIN numeric_transfers t ON t.chain_id = p.chain_id AND t.from_address = p.address
    WHERE p.hops < 5 AND t.pos > p.pos AND t.amount > 0 AND t.to_address <> '0x' || repeat('0', 40)
)
SELECT chain_id, address, min(hops) AS hops, min(pos[1]) AS first_block FROM paths GROUP BY ALL
