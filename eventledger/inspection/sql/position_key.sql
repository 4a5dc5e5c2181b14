-- uses: all_events
SELECT chain_id, block_number, log_index, 1000000 * block_number + log_index AS position FROM all_events
