-- uses: canonical_headers, decoded_payloads
SELECT l.chain_id, p.params['vault'] AS child, 'liquidity_vault' AS template, min(l.block_number) AS created_at_block
FROM raw_logs l
JOIN canonical_headers h
    ON h.chain_id = l.chain_id AND h.block_number = l.block_number AND h.canonical_hash = l.block_hash
JOIN contract_bindings b ON b.chain_id = l.chain_id AND b.address = lower(l.address) AND b.start_block <= l.block_number
JOIN abi_events e ON e.abi_name = b.abi_name AND e.topic0 = lower(l.topics[1])
JOIN decoded_payloads p
    ON p.chain_id = l.chain_id AND p.block_hash = l.block_hash AND p.log_index = l.log_index AND p.abi_name = b.abi_name
WHERE b.contract_alias = 'vault_factory' AND e.event_name = 'VaultCreated'
GROUP BY ALL
