-- uses: accepted_logs
WITH events AS (
    SELECT *, event_name IN ('LpReimbursed', 'RecipientPaidByFallback', 'HeldForVault') AS settles,
           settles
               OR event_name IN ('IntentCreated', 'VaultCreated', 'FastFilled', 'ReimbursementRecorded', 'FeesAccrued')
               AS is_activity,
           coalesce(TRY_CAST(params['outputAmount'] AS DECIMAL(38, 0)),
                    -TRY_CAST(params['exposureCleared'] AS DECIMAL(38, 0))) AS owed,
           TRY_CAST(params['toProtocol'] AS DECIMAL(38, 0)) + TRY_CAST(params['toLps'] AS DECIMAL(38, 0)) AS earned
    FROM accepted_logs
)
SELECT h.chain_id, h.finalized AS as_of,
       count(*) FILTER (event_name = 'IntentCreated') AS intents_created,
       count(*) FILTER (event_name = 'IntentCreated' AND params['tokenOut'] <> '0x' || repeat('0', 40))
           AS trade_intents_created,
       count(*) FILTER (event_name = 'FastFilled') AS intents_filled,
       count(*) FILTER (settles) AS intents_settled,
       count(*) FILTER (event_name = 'SwapFellBack') AS intents_fallen_back,
       count(*) FILTER (event_name = 'VaultCreated') AS vault_count,
       ifnull(sum(owed), 0) AS pending_settlement_value,
       if(sum(owed) > 0, min(block_timestamp) FILTER (event_name = 'FastFilled'), 0) AS oldest_unsettled_timestamp,
       ifnull(sum(earned), 0) AS total_fees_earned,
       max(block_number) FILTER (is_activity) AS updated_at_block,
       max(block_timestamp) FILTER (is_activity) AS updated_at_timestamp
FROM chain_heads h LEFT JOIN events e ON e.chain_id = h.chain_id AND e.block_number <= h.finalized
GROUP BY h.chain_id, h.finalized
