-- uses: vault_policy, vault_flows
WITH state AS (
    SELECT *, liquid_balance + outstanding_exposure AS capital,
           if(capital > 0, outstanding_exposure::DOUBLE * 10000 / capital::DOUBLE, NULL) AS ratio
    FROM vault_policy JOIN vault_flows USING (chain_id, vault)
)
SELECT chain_id, vault AS id, owner, label, COLUMNS('^(created_at|policy)_'),
       reserve_floor_bps, max_fill_bps, max_exposure_bps,
       liquid_balance, outstanding_exposure, accrued_protocol_fees,
       ifnull(ratio::BIGINT, 0) AS utilisation_bps,
       [policy_criticalFeeBps, policy_highFeeBps, policy_midFeeBps, policy_baseFeeBps][list_position(
           [ratio >= policy_criticalThresholdBps, ratio >= policy_highThresholdBps, ratio >= policy_midThresholdBps,
               true],
           true)] AS current_fee_bps,
       fill_count, COLUMNS('^total_'), paused, COLUMNS('^updated_at_')
FROM state
