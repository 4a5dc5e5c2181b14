-- uses: numeric_intents
SELECT chain_id, count(*) AS intent_count, count(*) FILTER (is_trade) AS trade_count
FROM numeric_intents GROUP BY chain_id
