-- uses: policy_at_movements
SELECT chain_id, block_number, log_index, vault, liquid_balance, outstanding_exposure, utilisation_bps,
       policy_then[5 - list_position(
           [ratio >= policy_then[7], ratio >= policy_then[6], ratio >= policy_then[5], true], true)] AS fee_bps,
       m.fee_bps AS current_policy_fee_bps
FROM policy_at_movements m
