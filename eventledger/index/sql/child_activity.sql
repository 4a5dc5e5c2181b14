-- uses: accepted_logs
SELECT c.*, count(l.log_index) AS event_count, max(l.block_number) AS last_event_block
FROM factory_children c LEFT JOIN accepted_logs l ON l.chain_id = c.chain_id AND l.address = c.child
GROUP BY ALL
