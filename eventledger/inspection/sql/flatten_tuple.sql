-- uses: setting_versions
SELECT chain_id, vault, made.policy, v.policy[1] AS policy_baseFeeBps, v.policy[2] AS policy_midFeeBps,
       v.policy[3] AS policy_highFeeBps, v.policy[4] AS policy_criticalFeeBps, v.policy[5] AS policy_midThresholdBps,
       v.policy[6] AS policy_highThresholdBps, v.policy[7] AS policy_criticalThresholdBps
FROM vault_created made JOIN setting_versions v USING (chain_id, vault)
WHERE version = 1
