-- uses: all_events
SELECT chain_id, block_number, log_index, format('{}-{}', tx_hash, log_index) AS id FROM all_events
