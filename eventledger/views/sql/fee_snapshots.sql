-- uses: priced_balances
SELECT chain_id, vault, liquid_balance, outstanding_exposure, utilisation_bps, fee_bps, block_number,
       block_timestamp AS timestamp
FROM priced_balances
