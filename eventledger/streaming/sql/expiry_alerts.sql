-- uses: numeric_intents, fill_events, settlement_events
SELECT i.intent_id AS id, i.chain_id, i.destination_chain_id, i.amount, i.deadline,
       CASE WHEN count(f.id) > 0 THEN 'filled_late' WHEN count(s.id) > 0 THEN 'settled' ELSE 'open' END AS state
FROM numeric_intents i
JOIN chain_heads h ON h.chain_id = i.destination_chain_id AND i.deadline < h.tip_timestamp
LEFT JOIN fill_events f ON f.chain_id = h.chain_id AND f.intent_id = i.intent_id
LEFT JOIN settlement_events s ON s.chain_id = h.chain_id AND s.intent_id = i.intent_id
GROUP BY i.intent_id, i.chain_id, i.destination_chain_id, i.amount, i.deadline
HAVING count(*) FILTER (f.block_timestamp <= i.deadline) = 0
