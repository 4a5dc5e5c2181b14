-- uses: cross_chain_intents
WITH staged AS (
    SELECT i.destination_chain_id, i.max_fee_bps, i.amount,
           CASE WHEN fill IS NOT NULL AND settlement IS NOT NULL THEN 'completed'
                WHEN fill IS NOT NULL THEN 'awaiting_settlement'
                WHEN settlement IS NOT NULL THEN 'settled_unfilled'
                WHEN h.chain_id IS NULL THEN 'unknown_destination'
                WHEN i.deadline < h.tip_timestamp THEN 'expired' ELSE 'waiting' END AS stage
    FROM numeric_intents i
    JOIN cross_chain_intents c ON c.id = i.intent_id
    LEFT JOIN chain_heads h ON h.chain_id = i.destination_chain_id
)
SELECT destination_chain_id, max_fee_bps, stage, count(*) AS intent_count, ifnull(sum(amount), 0) AS volume,
       count(*) / sum(count(*)) OVER (PARTITION BY destination_chain_id, max_fee_bps) AS share
FROM staged
GROUP BY destination_chain_id, max_fee_bps, stage
