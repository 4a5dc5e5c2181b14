-- uses: numeric_intents, fills
SELECT i.destination_chain_id, i.token_out, count(*) AS trade_count, count(f.id) AS filled,
       count(*) FILTER (f.delivered_via = 'SWAP') AS swapped,
       count(*) FILTER (f.delivered_via = 'SWAP_FALLBACK') AS fell_back,
       count(*) FILTER (f.delivered_via = 'SWAP' AND f.amount_out < i.target_min_out) AS below_minimum,
       fell_back / nullif(filled, 0) AS fallback_rate
FROM numeric_intents i
LEFT JOIN fill_events e ON e.chain_id = i.destination_chain_id AND e.intent_id = i.intent_id AND e.attempt = 1
LEFT JOIN fills f ON f.chain_id = e.chain_id AND f.block_number = e.block_number AND f.id = e.id
WHERE i.is_trade
GROUP BY i.destination_chain_id, i.token_out
