-- uses: accepted_logs
SELECT chain_id, block_number, log_index, block_hash, block_timestamp, tx_hash, address,
       params['intentId'] AS intentId, params['sender'] AS sender, params['recipient'] AS recipient,
       params['intentVersion']::BIGINT AS intentVersion, params['inputToken'] AS inputToken,
       params['amount'] AS amount, TRY_CAST(amount AS DECIMAL(38, 0)) AS amount_dec,
       params['sourceChainId'] AS sourceChainId, TRY_CAST(sourceChainId AS DECIMAL(38, 0)) AS sourceChainId_dec,
       params['destinationChainId'] AS destinationChainId,
       TRY_CAST(destinationChainId AS DECIMAL(38, 0)) AS destinationChainId_dec,
       params['maxFeeBps']::BIGINT AS maxFeeBps, params['deadline']::DECIMAL(20, 0) AS deadline,
       params['nonce'] AS nonce, TRY_CAST(nonce AS DECIMAL(38, 0)) AS nonce_dec, params['tokenOut'] AS tokenOut,
       params['targetMinOut'] AS targetMinOut, TRY_CAST(targetMinOut AS DECIMAL(38, 0)) AS targetMinOut_dec,
       params['settlementRef'] AS settlementRef
FROM accepted_logs
WHERE table_name = 'intent_router__intent_created'
