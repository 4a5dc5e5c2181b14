-- uses: numeric_intents, fill_events, settlement_events
SELECT chain_id, intent_id AS id, sender, recipient, intent_version, input_token, amount, token_out, target_min_out,
       source_chain_id, destination_chain_id, max_fee_bps, deadline, nonce, settlement_ref,
       if(fill IS NULL, 'PENDING', 'FAST_FILLED') AS fast_status,
       if(settlement IS NULL, 'PENDING', 'SETTLED') AS canonical_status,
       block_number AS created_at_block, block_timestamp AS created_at_timestamp, tx_hash AS created_tx_hash,
       fill, fill_vault, settlement, settlement_outcome
FROM numeric_intents
LEFT JOIN (SELECT chain_id, intent_id, id AS fill, vault AS fill_vault FROM fill_events WHERE attempt = 1)
    USING (chain_id, intent_id)
LEFT JOIN (SELECT chain_id, intent_id, id AS settlement, outcome AS settlement_outcome
           FROM settlement_events WHERE attempt = 1)
    USING (chain_id, intent_id)
