-- uses: numeric_transfers
SELECT chain_id, block_number, log_index, t.amount, n.amount AS amount_dec
FROM token_transfers t JOIN numeric_transfers n USING (chain_id, block_number, log_index)
