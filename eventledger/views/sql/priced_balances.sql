-- uses: running_balances, setting_versions
-- Running balances of created vaults under their current policy. Tiers count from 1 (base) to 4 (critical).
SELECT b.*,
       liquid_balance + outstanding_exposure AS capital,
       if(capital > 0, outstanding_exposure::DOUBLE * 10000 / capital::DOUBLE, NULL) AS ratio,
       ifnull(ratio::BIGINT, 0) AS utilisation_bps,
       5 - list_position([ratio >= policy[7], ratio >= policy[6], ratio >= policy[5], true], true) AS tier,
       policy[tier] AS fee_bps
FROM running_balances b JOIN setting_versions now USING (chain_id, vault)
WHERE now.to_block IS NULL
