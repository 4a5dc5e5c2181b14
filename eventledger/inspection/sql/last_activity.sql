-- uses: all_events
SELECT chain_id, address, max(block_number) AS block_number, max(block_timestamp) AS block_timestamp
FROM all_events
GROUP BY chain_id, address
