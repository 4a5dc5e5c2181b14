SELECT chain_id, block_number, block_hash, block_timestamp, tx_hash, log_index, address,
       1000000 * block_number + log_index AS _seq, intent_id AS intentId, outcome, amount,
       TRY_CAST(nullif(regexp_extract(amount, '^[0-9]+$'), '') AS DECIMAL(38, 0)) AS amount_dec,
       cctp_nonce AS cctpNonce, contract_alias
FROM receiver_events
WHERE event_name = 'SettledWithProof'
