-- uses: numeric_intents
WITH releases AS (
    SELECT chain_id, p ->> 'intentId' AS intent_id, count(*) AS times,
           sum(TRY_CAST(nullif(regexp_extract(p ->> 'amount', '^[0-9]+$'), '') AS DECIMAL(38, 0))) AS total
    FROM (SELECT *, TRY_CAST(params AS JSON) AS p FROM control_events)
    WHERE contract_alias = 'intent_router' AND event_name = 'InFlightReleased' AND intent_id IS NOT NULL
    GROUP BY ALL
), created AS (
    SELECT chain_id, intent_id, amount, true AS is_known,
           (SELECT min(s.block_timestamp) FROM receiver_events s
            WHERE s.chain_id = i.destination_chain_id AND s.intent_id = i.intent_id
              AND event_name IN ('LpReimbursed', 'RecipientPaidByFallback', 'HeldForVault')) AS settled_at_timestamp
    FROM numeric_intents i
)
SELECT chain_id, intent_id, amount, ifnull(times, 0) AS release_count, ifnull(total, 0) AS released,
       settled_at_timestamp,
       CASE WHEN is_known IS NULL THEN 'unknown_intent'
            WHEN release_count = 0 AND settled_at_timestamp IS NULL THEN 'in_flight'
            WHEN release_count = 0 THEN 'due'
            WHEN settled_at_timestamp IS NULL THEN 'released_unsettled'
            WHEN amount IS DISTINCT FROM released THEN 'amount_differs'
            ELSE 'closed' END AS status
FROM created FULL JOIN releases USING (chain_id, intent_id)
