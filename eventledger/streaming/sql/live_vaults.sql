-- uses: vaults_from_logs, accepted_logs, indexed_blocks
WITH first_fills AS (
    SELECT chain_id, params['intentId'] AS intent_id, arg_min(address, [block_number, log_index]) AS vault
    FROM accepted_logs
    WHERE event_name = 'FastFilled'
    GROUP BY ALL
)
SELECT v.*,
       (SELECT count(*) FROM accepted_logs e
        WHERE e.chain_id = v.chain_id AND e.address = v.id
          AND event_name IN ('Deposit', 'Withdraw', 'FastFilled', 'ReimbursementRecorded')) AS snapshot_count,
       (SELECT count(*) FROM accepted_logs e
        WHERE e.chain_id = v.chain_id AND params['vault'] = v.id
          AND event_name IN ('LpReimbursed', 'HeldForVault')) AS settlement_count,
       (SELECT count(*) FROM accepted_logs e JOIN first_fills f ON f.chain_id = e.chain_id
        WHERE event_name = 'IntentCreated' AND params['intentId'] = f.intent_id
          AND f.chain_id = v.chain_id AND f.vault = v.id) AS intent_count,
       as_of, lag_blocks
FROM vaults_from_logs v JOIN indexed_blocks USING (chain_id)
