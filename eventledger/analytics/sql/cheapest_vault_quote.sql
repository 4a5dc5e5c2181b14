-- uses: cross_chain_intents, vaults
SELECT i.intent_id AS id, i.destination_chain_id, i.amount, v.id AS vault, v.current_fee_bps AS fee_bps,
       v.liquid_balance
FROM numeric_intents i
LEFT JOIN vaults v ON v.chain_id = i.destination_chain_id AND NOT v.paused
    AND v.liquid_balance >= i.amount AND v.current_fee_bps <= i.max_fee_bps
WHERE i.intent_id IN (SELECT id FROM cross_chain_intents WHERE fill IS NULL)
QUALIFY row_number() OVER (PARTITION BY i.intent_id ORDER BY v.current_fee_bps, v.liquid_balance DESC, v.id) = 1
