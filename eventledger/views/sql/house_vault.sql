-- uses: vaults
SELECT * FROM vaults QUALIFY row_number() OVER (PARTITION BY chain_id ORDER BY created_at_block, id) = 1
