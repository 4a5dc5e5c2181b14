-- uses: vaults
SELECT chain_id, id, row_number() OVER (PARTITION BY chain_id ORDER BY created_at_block, id) AS list_rank,
       label, liquid_balance, utilisation_bps, current_fee_bps
FROM vaults
