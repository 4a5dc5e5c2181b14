-- uses: policy_at_movements
WITH before AS (
    SELECT chain_id, block_number, log_index,
           ifnull(sum(liquid_change) OVER earlier, 0) AS liquid_before,
           ifnull(sum(exposure_change) OVER earlier, 0) AS exposure_before,
           liquid_before + exposure_before AS held,
           if(held > 0, exposure_before::DOUBLE * 10000 / held::DOUBLE, NULL) AS used
    FROM signed_deltas
    WINDOW earlier AS (PARTITION BY chain_id, vault ORDER BY block_number, log_index
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT chain_id, block_number, log_index, m.vault, e.intent_id, liquid_before, exposure_before,
       policy_then[5 - list_position(
           [used >= policy_then[7], used >= policy_then[6], used >= policy_then[5], true], true)] AS ladder_fee_bps,
       e.fee_bps AS charged_fee_bps, e.fee_bps - ladder_fee_bps AS excess_bps
FROM policy_at_movements m
JOIN before USING (chain_id, block_number, log_index)
JOIN vault_events e USING (chain_id, block_number, log_index)
WHERE e.event_name = 'FastFilled'
