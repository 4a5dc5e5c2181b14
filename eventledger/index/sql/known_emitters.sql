-- uses: factory_children
SELECT chain_id, address, contract_alias, abi_name, start_block FROM contract_bindings
UNION ALL
SELECT chain_id, child, template, template, created_at_block
FROM factory_children c ANTI JOIN contract_bindings b ON b.chain_id = c.chain_id AND b.address = c.child
