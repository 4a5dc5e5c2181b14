-- uses: fill_events, settlement_events
SELECT * FROM (
    SELECT chain_id, block_number, log_index, event_name, address, intent_id, CASE
        WHEN event_name IN ('FastFilled', 'LpReimbursed', 'RecipientPaidByFallback', 'HeldForVault')
         AND NOT EXISTS (FROM intent_created i WHERE i.intent_id = e.intent_id) THEN 'unknown_intent'
        WHEN event_name IN ('ReimbursementRecorded', 'FeesAccrued', 'DeliveredViaSwap', 'SwapFellBack')
         AND NOT EXISTS (FROM fill_events f
                         WHERE f.chain_id = e.chain_id AND f.vault = e.address AND f.intent_id = e.intent_id)
                             THEN 'no_fill'
        WHEN event_name = 'SettledWithProof'
         AND NOT EXISTS (FROM settlement_events s WHERE s.chain_id = e.chain_id AND s.intent_id = e.intent_id)
            THEN 'no_settlement'
        END AS problem
    FROM (FROM vault_events UNION ALL BY NAME FROM receiver_events) e
)
WHERE problem IS NOT NULL
