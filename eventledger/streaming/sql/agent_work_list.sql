-- uses: cross_chain_intents, house_vault, protocol_state
SELECT i.destination_chain_id,
       row_number() OVER (PARTITION BY i.destination_chain_id ORDER BY i.created_at_timestamp, i.id) AS queue_rank,
       i.id, i.chain_id, i.amount, i.created_at_timestamp, v.id AS vault, v.liquid_balance, v.current_fee_bps,
       p.pending_settlement_value
FROM cross_chain_intents i
LEFT JOIN house_vault v ON v.chain_id = i.destination_chain_id
LEFT JOIN protocol_state p ON p.chain_id = i.destination_chain_id
WHERE i.fill IS NULL
QUALIFY queue_rank <= 50
