-- uses: numeric_intents, fill_events, settlement_events
SELECT i.intent_id AS id, i.chain_id, i.destination_chain_id, i.amount, i.block_timestamp AS created_at_timestamp,
       if(f.id IS NULL, 'PENDING', 'FAST_FILLED') AS fast_status,
       if(s.id IS NULL, 'PENDING', 'SETTLED') AS canonical_status,
       f.id AS fill, f.vault AS fill_vault, f.block_timestamp AS filled_at_timestamp,
       s.id AS settlement, s.outcome AS settlement_outcome, s.block_timestamp AS settled_at_timestamp
FROM numeric_intents i
LEFT JOIN fill_events f ON f.intent_id = i.intent_id AND f.chain_id = i.destination_chain_id AND f.attempt = 1
LEFT JOIN settlement_events s ON s.intent_id = i.intent_id AND s.chain_id = i.destination_chain_id AND s.attempt = 1
