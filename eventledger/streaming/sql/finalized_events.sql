-- uses: indexed_events
SELECT e.* FROM indexed_events e JOIN chain_heads h USING (chain_id) WHERE e.block_number <= h.finalized
