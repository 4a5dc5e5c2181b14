WITH router AS (
    SELECT chain_id, [block_number, log_index] AS pos, event_name, TRY_CAST(params AS JSON) AS p
    FROM control_events
    WHERE contract_alias = 'intent_router' AND event_name <> 'InFlightReleased'
), in_force AS (
    SELECT i.*, settings.*,
           EXISTS (FROM intent_created e WHERE e.chain_id = i.chain_id AND e.sender = i.sender AND e.nonce = i.nonce
                   AND [e.block_number, e.log_index] < [i.block_number, i.log_index]) AS is_reused
    FROM intent_created i, LATERAL (
        SELECT arg_max(p ->> 'paused', pos) FILTER (event_name = 'PausedSet') AS paused,
               arg_max(p ->> 'allowed', pos) FILTER (event_name = 'TradeIntentsAllowedSet') AS trades,
               arg_max(p ->> 'maxIntentAmount', pos) FILTER (event_name = 'LimitsConfigured') AS cap,
               arg_max(p ->> 'receiver', pos) FILTER (event_name = 'DestinationConfigured') AS destination
        FROM router r
        WHERE r.chain_id = i.chain_id AND pos < [i.block_number, i.log_index]
          AND (event_name <> 'DestinationConfigured' OR (p ->> 'chainId') = i.destination_chain_id::VARCHAR)
    ) settings
)
SELECT intent_id, rule, chain_id, block_number, setting_value
FROM in_force, LATERAL (VALUES
    ('router_paused', paused, paused = 'true'),
    ('trades_disabled', trades, trades = 'false' AND token_out <> '0x' || repeat('0', 40)),
    ('amount_above_cap', cap, regexp_full_match(amount || cap, '[0-9]+')
        AND TRY_CAST(amount AS DECIMAL(38, 0)) > TRY_CAST(cap AS DECIMAL(38, 0))),
    ('destination_not_allowed', destination, ifnull(destination = '0x' || repeat('0', 40), true)),
    ('nonce_reused', NULL, is_reused)
) rules(rule, setting_value, is_broken)
WHERE is_broken
