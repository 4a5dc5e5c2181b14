-- uses: signed_deltas
SELECT chain_id, vault, block_number, log_index, block_timestamp,
       sum(liquid_change) OVER history AS liquid_balance,
       sum(exposure_change) OVER history AS outstanding_exposure
FROM signed_deltas
WINDOW history AS (PARTITION BY chain_id, vault ORDER BY block_number, log_index)
