-- uses: setting_versions
SELECT chain_id, vault, version, event_name, policy, reserve_floor_bps, max_fill_bps, max_exposure_bps,
       block_number AS from_block, log_index AS from_log_index, to_block, to_log_index
FROM setting_versions
