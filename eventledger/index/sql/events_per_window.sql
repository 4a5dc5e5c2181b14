-- uses: accepted_logs
SELECT chain_id, block_number // 4000 * 4000 AS window_start, count(*) AS event_count,
       count(*) FILTER (event_name = 'VaultCreated') AS vaults_created,
       count(*) FILTER (contract_alias = 'liquidity_vault') AS child_events,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM accepted_logs
GROUP BY ALL
