-- uses: vault_policy
SELECT chain_id, vault, made.reserve_floor_bps AS initial_reserve_floor_bps, made.max_fill_bps AS initial_max_fill_bps,
       made.max_exposure_bps AS initial_max_exposure_bps, now.reserve_floor_bps, now.max_fill_bps, now.max_exposure_bps
FROM vault_created made JOIN vault_policy now USING (chain_id, vault)
