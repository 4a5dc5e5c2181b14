-- uses: numeric_vault_events
SELECT chain_id, vault, block_number, log_index, block_timestamp,
       CASE event_name WHEN 'Deposit' THEN assets WHEN 'Withdraw' THEN -assets
                       WHEN 'FastFilled' THEN -output_amount ELSE amount_received END AS liquid_change,
       CASE event_name WHEN 'FastFilled' THEN output_amount
                       WHEN 'ReimbursementRecorded' THEN -exposure_cleared ELSE 0 END AS exposure_change
FROM numeric_vault_events
WHERE event_name IN ('Deposit', 'Withdraw', 'FastFilled', 'ReimbursementRecorded')
