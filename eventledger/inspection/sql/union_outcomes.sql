-- uses: settlement_events
SELECT chain_id, block_number, log_index, contract_alias, intent_id, outcome, vault, recipient FROM settlement_events
