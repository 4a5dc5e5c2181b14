-- uses: accepted_logs, indexed_blocks
SELECT chain_id, row_number() OVER (PARTITION BY chain_id ORDER BY block_number DESC, log_index DESC) AS recency,
       printf('%012d-%06d', block_number, log_index) AS entity_id, address, params['intentId'] AS intentId,
       TRY_CAST(params['outputAmount'] AS DECIMAL(38, 0)) AS outputAmount_dec,
       count(*) OVER (PARTITION BY chain_id, address) AS vault_fills, as_of, lag_blocks, sealed_through
FROM accepted_logs JOIN indexed_blocks USING (chain_id)
WHERE table_name = 'liquidity_vault__fast_filled'
QUALIFY recency <= 10
