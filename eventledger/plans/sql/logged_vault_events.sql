-- uses: accepted_logs
SELECT chain_id, block_number, log_index, block_timestamp, address, event_name,
       params['inputAmount'] AS input_amount, params['outputAmount'] AS output_amount,
       params['feeAmount'] AS fee_amount,
       params['amountOut'] AS amount_out, params['usdcDelivered'] AS usdc_delivered, params['assets'] AS assets,
       params['shares'] AS shares, params['amountReceived'] AS amount_received,
       params['exposureCleared'] AS exposure_cleared, params['toProtocol'] AS to_protocol, params['toLps'] AS to_lps,
       params['paused'] AS paused, params['policy'] AS policy, params['reserveFloorBps']::BIGINT AS reserve_floor_bps,
       params['maxFillBps']::BIGINT AS max_fill_bps, params['maxExposureBps']::BIGINT AS max_exposure_bps
FROM accepted_logs
WHERE contract_alias = 'liquidity_vault'
