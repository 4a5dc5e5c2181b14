-- uses: settlement_events
SELECT h.chain_id, h.intent_id, h.vault, h.address AS receiver, h.amount, h.block_timestamp AS held_at_timestamp,
       if(r.id IS NULL, 'held', 'released') AS state, r.block_timestamp AS released_at_timestamp,
       r.block_timestamp - h.block_timestamp AS held_seconds
FROM settlement_events h
LEFT JOIN settlement_events r
    ON r.chain_id = h.chain_id AND r.intent_id = h.intent_id AND r.event_name = 'LpReimbursed' AND r.pos > h.pos
WHERE h.event_name = 'HeldForVault'
QUALIFY row_number() OVER (PARTITION BY h.chain_id, h.intent_id ORDER BY h.pos, r.pos) = 1
