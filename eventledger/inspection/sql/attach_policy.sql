-- uses: signed_deltas, vault_policy
SELECT chain_id, block_number, log_index, vault, COLUMNS('^policy_')
FROM signed_deltas JOIN vault_policy USING (chain_id, vault)
