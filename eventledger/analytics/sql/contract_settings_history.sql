WITH events AS (
    SELECT *, TRY_CAST(params AS JSON) AS p FROM control_events
), changes AS (
    SELECT *, unnest(CASE
        WHEN event_name IN ('RouterInitialized', 'FactoryInitialized', 'ReceiverInitialized')
            THEN [['owner', '', p ->> 'owner']]
        WHEN event_name = 'OwnerTransferred' THEN [['owner', '', p ->> 'newOwner']]
        WHEN event_name = 'PausedSet' THEN [['paused', '', p ->> 'paused']]
        WHEN event_name = 'TradeIntentsAllowedSet' THEN [['trade_intents_allowed', '', p ->> 'allowed']]
        WHEN event_name = 'LimitsConfigured' THEN [['max_intent_amount', '', p ->> 'maxIntentAmount'],
                                                   ['max_in_flight_value', '', p ->> 'maxInFlightValue']]
        WHEN event_name = 'DestinationConfigured' THEN [['destination', p ->> 'chainId', p ->> 'receiver']]
        WHEN event_name = 'ReporterSet' THEN [['reporter', p ->> 'reporter', p ->> 'allowed']]
        END) AS change
    FROM events
)
SELECT chain_id, address, change[1] AS setting, change[2] AS subject, row_number() OVER history AS version,
       contract_alias, change[3] AS setting_value, block_number AS from_block,
       lead(block_number) OVER history AS to_block, to_block IS NULL AS is_current
FROM changes
WHERE change[2] IS NOT NULL AND change[3] IS NOT NULL
WINDOW history AS (PARTITION BY chain_id, address, change[1], change[2] ORDER BY block_number, log_index)
