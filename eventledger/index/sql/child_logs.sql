-- uses: known_emitters
SELECT l.*, k.contract_alias
FROM raw_logs l
JOIN known_emitters k ON k.chain_id = l.chain_id AND k.address = lower(l.address) AND k.start_block <= l.block_number
JOIN abi_events e ON e.abi_name = k.abi_name AND e.topic0 = lower(l.topics[1]) AND e.listed
WHERE k.contract_alias = 'liquidity_vault'
