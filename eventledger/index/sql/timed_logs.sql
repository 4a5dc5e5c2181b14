-- uses: canonical_headers
SELECT l.*, h.block_timestamp
FROM raw_logs l JOIN canonical_headers h USING (chain_id, block_number)
WHERE h.canonical_hash = l.block_hash
