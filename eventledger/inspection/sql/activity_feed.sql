-- uses: all_events
SELECT chain_id, block_number, log_index, block_timestamp, table_name FROM all_events
