-- uses: priced_balances
SELECT chain_id, block_number, log_index, vault, liquid_balance, outstanding_exposure, utilisation_bps, fee_bps,
       block_timestamp AS timestamp
FROM priced_balances
