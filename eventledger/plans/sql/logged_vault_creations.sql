-- uses: accepted_logs
SELECT chain_id, block_number, log_index, block_timestamp, params['vault'] AS vault, params['owner'] AS owner,
       params['label'] AS label, params['policy'] AS policy, params['reserveFloorBps']::BIGINT AS reserve_floor_bps,
       params['maxFillBps']::BIGINT AS max_fill_bps, params['maxExposureBps']::BIGINT AS max_exposure_bps
FROM accepted_logs
WHERE table_name = 'vault_factory__vault_created'
QUALIFY row_number() OVER (PARTITION BY chain_id, vault ORDER BY block_number, log_index) = 1
