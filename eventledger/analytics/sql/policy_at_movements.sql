-- uses: priced_balances
SELECT b.*, v.policy AS policy_then
FROM priced_balances b JOIN setting_versions v USING (chain_id, vault)
WHERE (v.version = 1 OR [v.block_number, v.log_index] < [b.block_number, b.log_index])
  AND (v.to_block IS NULL OR [b.block_number, b.log_index] < [v.to_block, v.to_log_index])
