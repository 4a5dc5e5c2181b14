-- uses: all_events, fill_events, vault_flows, priced_balances, protocol_state
WITH sums AS (
    SELECT chain_id, any_value(pending_settlement_value) <> ifnull(sum(outstanding_exposure), 0) AS exposure_differs,
           any_value(intents_filled) <> ifnull(sum(fill_count), 0) AS fills_differ,
           any_value(p.total_fees_earned) <> ifnull(sum(f.total_fees_earned), 0) AS fees_differ
    FROM protocol_state p LEFT JOIN vault_flows f USING (chain_id)
    GROUP BY chain_id
), last_snapshots AS (
    SELECT * FROM priced_balances
    QUALIFY row_number() OVER (PARTITION BY chain_id, vault ORDER BY block_number DESC, log_index DESC) = 1
), findings(chain_id, rule) AS (
    SELECT chain_id, 'repeated_position' FROM all_events GROUP BY chain_id, block_number, log_index HAVING count(*) > 1
    UNION ALL SELECT chain_id, 'log_index_range' FROM all_events WHERE log_index NOT BETWEEN 0 AND 999999
    UNION ALL SELECT chain_id, 'uncreated_vault' FROM numeric_vault_events
        ANTI JOIN vault_created USING (chain_id, vault)
              GROUP BY chain_id, vault
    UNION ALL SELECT chain_id, 'double_fill' FROM fill_events WHERE attempt = 2 AND intent_id IS NOT NULL
    UNION ALL SELECT chain_id, 'negative_balance' FROM vault_flows WHERE least(liquid_balance, outstanding_exposure) < 0
    UNION ALL SELECT chain_id, 'snapshot_mismatch' FROM vault_flows f JOIN last_snapshots s USING (chain_id, vault)
              WHERE f.liquid_balance <> ifnull(s.liquid_balance, 0)
                 OR f.outstanding_exposure <> ifnull(s.outstanding_exposure, 0)
    UNION ALL SELECT chain_id, 'exposure_total' FROM sums WHERE exposure_differs
    UNION ALL SELECT chain_id, 'fill_total' FROM sums WHERE fills_differ
    UNION ALL SELECT chain_id, 'fee_total' FROM sums WHERE fees_differ
), checks AS (
    SELECT chain_id,
           unnest(['repeated_position', 'log_index_range', 'uncreated_vault', 'double_fill', 'negative_balance',
                             'snapshot_mismatch', 'exposure_total', 'fill_total', 'fee_total']) AS rule
    FROM chain_heads
)
SELECT chain_id, rule, count(findings.rule) AS violations, violations = 0 AS passed
FROM checks LEFT JOIN findings USING (chain_id, rule)
GROUP BY chain_id, rule
