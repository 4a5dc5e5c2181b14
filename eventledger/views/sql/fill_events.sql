-- uses: numeric_vault_events
-- Fills, numbered per chain and intent.
SELECT *, format('{}-{}', tx_hash, log_index) AS id,
       row_number() OVER (PARTITION BY chain_id, intent_id ORDER BY pos) AS attempt
FROM numeric_vault_events
WHERE event_name = 'FastFilled'
