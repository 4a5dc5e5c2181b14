-- uses: fill_events
SELECT i.intent_id, 1000000 * f.block_number + f.log_index AS fill_position, f.vault AS fill_vault
FROM intent_created i
LEFT JOIN fill_events f ON f.intent_id = i.intent_id AND f.chain_id = i.destination_chain_id AND f.attempt = 1
