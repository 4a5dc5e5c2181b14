-- The rows of the six event tables, with their table names.
SELECT chain_id, block_number, log_index, block_hash, block_timestamp, tx_hash, address, contract_alias, event_name,
       contract_alias || '__' || lower(left(event_name, 1) || regexp_replace(event_name[2:], '([A-Z])', '_\1', 'g'))
           AS table_name
FROM (
    SELECT *, 'intent_router' AS contract_alias, 'IntentCreated' AS event_name FROM intent_created
    UNION ALL BY NAME SELECT *, 'vault_factory' AS contract_alias, 'VaultCreated' AS event_name FROM vault_created
    UNION ALL BY NAME SELECT *, 'liquidity_vault' AS contract_alias FROM vault_events
    UNION ALL BY NAME SELECT * FROM receiver_events
    UNION ALL BY NAME SELECT * FROM control_events
    UNION ALL BY NAME SELECT *, 'token' AS contract_alias, 'Transfer' AS event_name FROM token_transfers
)
