-- uses: protocol_events
SELECT chain_id, 'protocol' AS id,
       count(*) FILTER (kind = 'intent') AS intents_created,
       count(*) FILTER (is_trade) AS trade_intents_created,
       count(*) FILTER (kind = 'FastFilled') AS intents_filled,
       count(*) FILTER (kind = 'settlement') AS intents_settled,
       count(*) FILTER (kind = 'SwapFellBack') AS intents_fallen_back,
       count(*) FILTER (kind = 'creation') AS vault_count,
       ifnull(sum(owed), 0) AS pending_settlement_value,
       if(sum(owed) > 0, min(block_timestamp) FILTER (kind = 'FastFilled'), 0) AS oldest_unsettled_timestamp,
       ifnull(sum(earned), 0) AS total_fees_earned,
       max(block_number) FILTER (kind <> 'SwapFellBack') AS updated_at_block,
       max(block_timestamp) FILTER (kind <> 'SwapFellBack') AS updated_at_timestamp
FROM chain_heads LEFT JOIN protocol_events USING (chain_id)
GROUP BY chain_id
