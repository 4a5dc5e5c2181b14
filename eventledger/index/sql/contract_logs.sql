SELECT l.*, b.contract_alias
FROM raw_logs l
JOIN contract_bindings b ON b.chain_id = l.chain_id AND b.address = lower(l.address) AND b.start_block <= l.block_number
