-- Settlements with numeric amounts and outcome labels, numbered per chain and intent.
SELECT e.* EXCLUDE (amount, outcome), labels.outcome,
       TRY_CAST(nullif(regexp_extract(amount, '^[0-9]+$'), '') AS DECIMAL(38, 0)) AS amount,
       format('{}-{}', tx_hash, log_index) AS id,
       [block_number, log_index] AS pos,
       row_number() OVER (PARTITION BY chain_id, intent_id ORDER BY block_number, log_index) AS attempt
FROM receiver_events e
JOIN (VALUES ('LpReimbursed', 'LP_REIMBURSED'),
             ('RecipientPaidByFallback', 'RECIPIENT_FALLBACK'),
             ('HeldForVault', 'HELD_FOR_VAULT')) labels(event_name, outcome) USING (event_name)
