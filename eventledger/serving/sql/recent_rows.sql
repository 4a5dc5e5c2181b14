-- uses: all_events
SELECT chain_id, table_name,
       row_number() OVER (PARTITION BY chain_id, table_name ORDER BY block_number DESC, log_index DESC, tx_hash DESC)
           AS recency,
       format('{:012d}-{:06d}', block_number, log_index) AS entity_id, block_timestamp, tx_hash, address
FROM all_events
QUALIFY recency <= 10
