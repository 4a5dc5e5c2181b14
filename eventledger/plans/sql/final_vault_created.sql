SELECT e.* FROM vault_created e JOIN chain_heads h USING (chain_id) WHERE e.block_number <= h.finalized
