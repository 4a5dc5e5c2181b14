-- uses: judged_logs
SELECT chain_id, block_hash, log_index, block_number, status,
       if(status IN ('no_header', 'orphaned'), NULL, contract_alias) AS contract_alias, copies
FROM judged_logs
