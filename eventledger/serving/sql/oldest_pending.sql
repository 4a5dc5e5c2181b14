-- uses: pending_intents
SELECT chain_id, row_number() OVER (PARTITION BY chain_id ORDER BY created_at_timestamp, id) AS queue_rank,
       id, sender, amount, destination_chain_id, max_fee_bps, deadline, created_at_timestamp, canonical_status
FROM pending_intents
QUALIFY queue_rank <= 50
