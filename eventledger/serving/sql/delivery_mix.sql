-- uses: numeric_vault_events
WITH seen AS (
    SELECT *, max(CASE WHEN intent_id IS NULL THEN NULL WHEN event_name = 'SwapFellBack' THEN 'SWAP_FALLBACK'
                       WHEN event_name = 'DeliveredViaSwap' THEN 'SWAP' END)
                  OVER (PARTITION BY chain_id, intent_id) AS route
    FROM numeric_vault_events JOIN chain_heads USING (chain_id)
    WHERE block_number <= tip
)
SELECT chain_id, ifnull(route, 'USDC') AS delivered_via, count(*) AS fill_count, count(DISTINCT vault) AS vaults,
       ifnull(sum(fee_amount), 0) AS fees,
       (SELECT to_json(list({chain_id: chain_id, as_of: tip, sealed_through: finalized} ORDER BY chain_id))::VARCHAR
        FROM chain_heads) AS _provenance
FROM seen
WHERE event_name = 'FastFilled'
GROUP BY chain_id, delivered_via
