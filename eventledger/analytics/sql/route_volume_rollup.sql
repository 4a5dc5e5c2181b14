-- uses: numeric_intents
SELECT CASE WHEN chain_id IS NULL THEN 'total' WHEN destination_chain_id IS NULL THEN 'source'
            WHEN day IS NULL THEN 'route' ELSE 'day' END AS level,
       chain_id, destination_chain_id, day, count(*) AS intent_count, count(*) FILTER (is_trade) AS trade_count,
       ifnull(sum(amount), 0) AS volume, count(DISTINCT sender) AS senders
FROM numeric_intents
GROUP BY ROLLUP (chain_id, destination_chain_id, day)
HAVING count(*) > 0
