-- The settings of each created vault after its creation and after every change.
WITH changes AS (
    SELECT chain_id, vault, 'VaultCreated' AS event_name, block_number, log_index, policy,
           reserve_floor_bps, max_fill_bps, max_exposure_bps
    FROM vault_created
    UNION ALL
    SELECT e.chain_id, e.address, e.event_name, e.block_number, e.log_index,
           if(e.event_name = 'FeePolicyConfigured', e.policy, NULL),
           if(e.event_name = 'ReserveFloorConfigured', e.reserve_floor_bps, NULL),
           if(e.event_name = 'FillLimitsConfigured', e.max_fill_bps, NULL),
           if(e.event_name = 'FillLimitsConfigured', e.max_exposure_bps, NULL)
    FROM vault_events e SEMI JOIN vault_created c ON c.chain_id = e.chain_id AND c.vault = e.address
    WHERE e.event_name IN ('FeePolicyConfigured', 'ReserveFloorConfigured', 'FillLimitsConfigured')
), parsed AS (
    SELECT *, [TRY_CAST(nullif(regexp_extract(member, '^[0-9]+$'), '') AS BIGINT)
               FOR member IN TRY_CAST(policy AS JSON) ->> '$[*]'] AS p
    FROM changes
)
SELECT chain_id, vault, event_name, block_number, log_index,
       row_number() OVER history AS version,
       [last_value(p[1] IGNORE NULLS) OVER history, last_value(p[2] IGNORE NULLS) OVER history,
        last_value(p[3] IGNORE NULLS) OVER history, last_value(p[4] IGNORE NULLS) OVER history,
        last_value(p[5] IGNORE NULLS) OVER history, last_value(p[6] IGNORE NULLS) OVER history,
        last_value(p[7] IGNORE NULLS) OVER history] AS policy,
       last_value(COLUMNS(['reserve_floor_bps', 'max_fill_bps', 'max_exposure_bps']) IGNORE NULLS) OVER history,
       lead(block_number) OVER history AS to_block,
       lead(log_index) OVER history AS to_log_index
FROM parsed
WINDOW history AS (PARTITION BY chain_id, vault ORDER BY event_name <> 'VaultCreated', block_number, log_index)
