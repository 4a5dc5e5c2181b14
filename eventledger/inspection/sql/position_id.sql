-- uses: all_events
SELECT chain_id, block_number, log_index, format('{:012d}-{:06d}', block_number, log_index) AS entity_id FROM all_events
