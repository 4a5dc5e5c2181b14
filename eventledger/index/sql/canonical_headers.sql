SELECT chain_id, block_number, block_hash AS canonical_hash, block_timestamp
FROM block_headers
QUALIFY row_number() OVER (PARTITION BY chain_id, block_number ORDER BY fetched_at DESC, block_hash DESC) = 1
