WITH changes AS (
    SELECT *, [block_number, log_index] AS pos,
           [TRY_CAST(nullif(regexp_extract(member, '^[0-9]+$'), '') AS BIGINT)
            FOR member IN TRY_CAST(if(event_name = 'FeePolicyConfigured', policy, NULL) AS JSON) ->> '$[*]'] AS p
    FROM vault_events
    WHERE event_name IN ('FeePolicyConfigured', 'FillLimitsConfigured', 'ReserveFloorConfigured')
), named AS (
    SELECT chain_id, address AS vault, pos, p[1] AS policy_baseFeeBps, p[2] AS policy_midFeeBps,
           p[3] AS policy_highFeeBps,
           p[4] AS policy_criticalFeeBps, p[5] AS policy_midThresholdBps, p[6] AS policy_highThresholdBps,
           p[7] AS policy_criticalThresholdBps,
           if(event_name = 'ReserveFloorConfigured', reserve_floor_bps, NULL) AS reserve_floor_bps,
           if(event_name = 'FillLimitsConfigured', COLUMNS(['max_fill_bps', 'max_exposure_bps']), NULL)
    FROM changes
)
SELECT chain_id, vault, any_value(COLUMNS(* EXCLUDE (chain_id, vault, pos)) ORDER BY pos DESC)
FROM named
GROUP BY chain_id, vault
