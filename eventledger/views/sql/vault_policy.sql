-- uses: setting_versions
SELECT chain_id, vault, made.owner, made.label,
       made.block_number AS created_at_block, made.block_timestamp AS created_at_timestamp,
       now.policy[1] AS policy_baseFeeBps, now.policy[2] AS policy_midFeeBps,
       now.policy[3] AS policy_highFeeBps, now.policy[4] AS policy_criticalFeeBps,
       now.policy[5] AS policy_midThresholdBps, now.policy[6] AS policy_highThresholdBps,
       now.policy[7] AS policy_criticalThresholdBps,
       now.reserve_floor_bps, now.max_fill_bps, now.max_exposure_bps
FROM vault_created made JOIN setting_versions now USING (chain_id, vault)
WHERE now.to_block IS NULL
