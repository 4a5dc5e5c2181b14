-- uses: accepted_logs
SELECT chain_id, block_number, log_index, table_name, block_hash, block_timestamp, tx_hash, address,
       1000000 * block_number + log_index AS _seq, param_values
FROM accepted_logs
