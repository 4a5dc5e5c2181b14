-- uses: protocol_events
SELECT count(*) FILTER (kind = 'intent') AS intents_created, count(*) FILTER (is_trade) AS trade_intents_created,
       count(*) FILTER (kind = 'FastFilled') AS intents_filled,
       count(*) FILTER (kind = 'settlement') AS intents_settled,
       count(*) FILTER (kind = 'SwapFellBack') AS intents_fallen_back,
       count(*) FILTER (kind = 'creation') AS vault_count,
       ifnull(sum(owed) FILTER (kind = 'FastFilled'), 0) AS advanced,
       ifnull(sum(-owed) FILTER (kind <> 'FastFilled'), 0) AS cleared,
       ifnull(sum(earned), 0) AS total_fees_earned,
       min(block_timestamp) FILTER (kind = 'FastFilled') AS first_fill_timestamp
FROM protocol_events
