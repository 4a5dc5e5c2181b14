-- uses: numeric_intents, numeric_vault_events, settlement_events
-- Every event that a protocol counter or total depends on.
SELECT chain_id, block_number, block_timestamp, event_name AS kind,
       CASE event_name WHEN 'FastFilled' THEN output_amount WHEN 'ReimbursementRecorded'
           THEN -exposure_cleared END AS owed,
       if(event_name = 'FeesAccrued', to_protocol + to_lps, NULL) AS earned
FROM numeric_vault_events
WHERE event_name IN ('FastFilled', 'ReimbursementRecorded', 'FeesAccrued', 'SwapFellBack')
UNION ALL BY NAME SELECT chain_id, block_number, block_timestamp, 'intent' AS kind, is_trade FROM numeric_intents
UNION ALL BY NAME SELECT chain_id, block_number, block_timestamp, 'creation' AS kind FROM vault_created
UNION ALL BY NAME SELECT chain_id, block_number, block_timestamp, 'settlement' AS kind FROM settlement_events
