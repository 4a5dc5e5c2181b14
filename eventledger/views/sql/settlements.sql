-- uses: settlement_events
SELECT chain_id, id, intent_id, outcome,
       if(outcome = 'RECIPIENT_FALLBACK', recipient, vault) AS counterparty,
       if(outcome = 'RECIPIENT_FALLBACK', NULL, vault) AS held_for_vault,
       amount, proofs > 0 AS via_proof, first_nonce AS cctp_nonce,
       block_number, block_timestamp AS timestamp, tx_hash, address AS receiver
FROM settlement_events s, LATERAL (
    SELECT count(*) AS proofs, any_value(p.cctp_nonce ORDER BY p.block_number, p.log_index) AS first_nonce
    FROM receiver_events p
    WHERE p.event_name = 'SettledWithProof' AND p.chain_id = s.chain_id AND p.intent_id = s.intent_id
)
