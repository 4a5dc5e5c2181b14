-- uses: distinct_requests, vaults
SELECT request_id, id IS NOT NULL AS found, id, label, liquid_balance, outstanding_exposure, utilisation_bps,
       current_fee_bps, paused, updated_at_block
FROM distinct_requests r LEFT JOIN vaults v ON v.chain_id = r.chain_id AND v.id = r.arg
WHERE route = 'vault'
