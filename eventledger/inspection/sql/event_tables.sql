-- uses: all_events
SELECT chain_id, table_name, count(*) AS row_count
FROM all_events
SEMI JOIN (SELECT ifnull(contract_alias, abi_name) AS contract_alias, event_name
           FROM abi_events LEFT JOIN contract_bindings USING (abi_name)
           WHERE listed) USING (contract_alias, event_name)
GROUP BY ALL
