-- uses: numeric_intents
SELECT chain_id, intent_id AS id, amount, target_min_out, nonce, block_number AS created_at_block FROM numeric_intents
