-- uses: known_emitters
SELECT l.chain_id, l.block_hash, l.log_index, l.block_number, l.tx_hash, lower(l.address) AS address, l.copies,
       h.block_timestamp, k.contract_alias, e.event_name, p.param_values, p.params,
       k.contract_alias || '_' || lower(regexp_replace(e.event_name, '([A-Z])', '_\1', 'g')) AS table_name,
       CASE WHEN h.canonical_hash IS NULL THEN 'no_header'
            WHEN h.canonical_hash <> l.block_hash THEN 'orphaned'
            WHEN k.address IS NULL THEN 'unknown_address'
            WHEN l.block_number < k.start_block THEN 'too_early'
            WHEN e.event_name IS NULL THEN 'unknown_event'
            WHEN p.param_values IS NULL THEN 'malformed'
            ELSE 'accepted' END AS status
FROM (SELECT *, count(*) AS copies FROM raw_logs GROUP BY ALL) l
LEFT JOIN canonical_headers h ON h.chain_id = l.chain_id AND h.block_number = l.block_number
LEFT JOIN known_emitters k ON k.chain_id = l.chain_id AND k.address = lower(l.address)
LEFT JOIN abi_events e ON e.abi_name = k.abi_name AND e.topic0 = lower(l.topics[1]) AND e.listed
LEFT JOIN decoded_payloads p
    ON p.chain_id = l.chain_id AND p.block_hash = l.block_hash AND p.log_index = l.log_index AND p.abi_name = k.abi_name
