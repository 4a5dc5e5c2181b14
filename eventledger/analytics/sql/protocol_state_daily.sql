-- uses: protocol_events
SELECT DISTINCT chain_id, day,
       count(*) FILTER (kind = 'intent') OVER so_far AS intents_created,
       count(*) FILTER (is_trade) OVER so_far AS trade_intents_created,
       count(*) FILTER (kind = 'FastFilled') OVER so_far AS intents_filled,
       count(*) FILTER (kind = 'settlement') OVER so_far AS intents_settled,
       count(*) FILTER (kind = 'creation') OVER so_far AS vault_count,
       ifnull(sum(owed) OVER so_far, 0) AS pending_settlement_value,
       ifnull(sum(earned) OVER so_far, 0) AS total_fees_earned
FROM (SELECT *, make_timestamp(block_timestamp * 1000000)::DATE AS day FROM protocol_events
    WHERE kind <> 'SwapFellBack')
WINDOW so_far AS (PARTITION BY chain_id ORDER BY day)
