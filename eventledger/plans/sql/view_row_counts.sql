-- input: intent_created = final_intent_created
-- input: vault_created = final_vault_created
-- input: vault_events = final_vault_events
-- input: receiver_events = final_receiver_events
-- uses: fills, settlements, house_vault, fee_snapshots, pending_intents, protocol_state
WITH listed(chain_id, view_name) AS (
    SELECT chain_id, 'vault_policy' FROM vault_policy
    UNION ALL SELECT chain_id, 'fills' FROM fills
    UNION ALL SELECT chain_id, 'settlements' FROM settlements
    UNION ALL SELECT chain_id, 'vault_flows' FROM vault_flows
    UNION ALL SELECT chain_id, 'vaults' FROM vaults
    UNION ALL SELECT chain_id, 'fee_snapshots' FROM fee_snapshots
    UNION ALL SELECT chain_id, 'intents' FROM intents
    UNION ALL SELECT chain_id, 'pending_intents' FROM pending_intents
    UNION ALL SELECT chain_id, 'protocol_state' FROM protocol_state
    UNION ALL SELECT chain_id, 'vault' FROM house_vault
), expected AS (
    SELECT chain_id, finalized,
           unnest(['vault_policy', 'fills', 'settlements', 'vault_flows', 'vaults', 'fee_snapshots',
                                        'intents', 'pending_intents', 'protocol_state', 'vault']) AS view_name
    FROM chain_heads
)
SELECT chain_id, view_name, count(listed.view_name) AS row_count, finalized AS as_of
FROM expected LEFT JOIN listed USING (chain_id, view_name)
GROUP BY ALL
