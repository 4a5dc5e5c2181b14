-- uses: fill_events
WITH deliveries AS (
    SELECT chain_id, intent_id,
           max(if(event_name = 'SwapFellBack', 'SWAP_FALLBACK', 'SWAP')) AS route,
           any_value(token_out ORDER BY event_name, pos) AS token,
           any_value(if(event_name = 'SwapFellBack', usdc_delivered, amount_out) ORDER BY event_name, pos) AS amount
    FROM numeric_vault_events
    WHERE event_name IN ('DeliveredViaSwap', 'SwapFellBack')
    GROUP BY chain_id, intent_id
)
SELECT chain_id, id, intent_id, vault, recipient, signer, input_amount, output_amount, fee_amount, fee_bps,
       ifnull(route, 'USDC') AS delivered_via, token AS token_out, amount AS amount_out,
       block_number, block_timestamp AS timestamp, tx_hash
FROM fill_events LEFT JOIN deliveries USING (chain_id, intent_id)
