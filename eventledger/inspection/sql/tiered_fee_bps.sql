-- uses: priced_balances
SELECT chain_id, block_number, log_index, vault, ['base', 'mid', 'high', 'critical'][tier] AS tier, fee_bps
FROM priced_balances
