-- uses: totals_by_key
SELECT chain_id, vault, ifnull(COLUMNS(['advanced', 'received', 'cleared']), 0)
FROM vault_created LEFT JOIN totals_by_key USING (chain_id, vault)
