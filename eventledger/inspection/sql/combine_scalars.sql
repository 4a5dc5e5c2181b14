-- uses: all_events
SELECT chain_id,
       (SELECT count(*) FROM intent_created t WHERE t.chain_id = c.chain_id) AS intent_created,
       (SELECT count(*) FROM vault_created t WHERE t.chain_id = c.chain_id) AS vault_created,
       (SELECT count(*) FROM vault_events t WHERE t.chain_id = c.chain_id) AS vault_events,
       (SELECT count(*) FROM receiver_events t WHERE t.chain_id = c.chain_id) AS receiver_events,
       (SELECT count(*) FROM control_events t WHERE t.chain_id = c.chain_id) AS control_events,
       (SELECT count(*) FROM token_transfers t WHERE t.chain_id = c.chain_id) AS token_transfers
FROM (SELECT DISTINCT chain_id FROM all_events) c
