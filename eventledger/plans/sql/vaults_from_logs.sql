-- input: vault_created = logged_vault_creations
-- input: vault_events = logged_vault_events
-- uses: vaults
SELECT chain_id, id, label, created_at_block, liquid_balance, outstanding_exposure, utilisation_bps, current_fee_bps,
       fill_count, paused
FROM vaults
