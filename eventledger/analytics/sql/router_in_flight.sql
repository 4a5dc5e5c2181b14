-- uses: numeric_intents
WITH router AS (
    SELECT chain_id, block_number, log_index, event_name,
           TRY_CAST(params AS JSON) ->> if(event_name = 'LimitsConfigured', 'maxInFlightValue', 'amount') AS text,
           TRY_CAST(nullif(regexp_extract(text, '^[0-9]+$'), '') AS DECIMAL(38, 0)) AS number
    FROM control_events
    WHERE contract_alias = 'intent_router'
), flights AS (
    SELECT *, sum(ifnull(delta, 0)) OVER (
        PARTITION BY chain_id ORDER BY block_number, log_index, event_name <> 'IntentCreated') AS in_flight
    FROM (
        SELECT chain_id, block_number, log_index, 'IntentCreated' AS event_name, amount AS delta FROM numeric_intents
        UNION ALL
        SELECT chain_id, block_number, log_index, event_name, -number FROM router WHERE event_name = 'InFlightReleased'
    )
)
SELECT f.*, caps.number AS cap, caps.number - f.in_flight AS headroom
FROM flights f
ASOF LEFT JOIN (SELECT * FROM router WHERE event_name = 'LimitsConfigured') caps
    ON caps.chain_id = f.chain_id AND [f.block_number, f.log_index] > [caps.block_number, caps.log_index]
