-- uses: cross_chain_intents
WITH routes AS (
    SELECT chain_id, destination_chain_id, count(*) AS intent_count, count(fill) AS filled,
           count(settlement) AS settled,
           list_sort(list(filled_at_timestamp - created_at_timestamp), 'ASC', 'NULLS LAST') AS to_fill,
           list_sort(list(settled_at_timestamp - created_at_timestamp), 'ASC', 'NULLS LAST') AS to_settle
    FROM cross_chain_intents
    GROUP BY ALL
)
SELECT * EXCLUDE (to_fill, to_settle),
       to_fill[(50 * filled + 99) // 100] AS fill_p50, to_fill[(90 * filled + 99) // 100] AS fill_p90,
       to_fill[(99 * filled + 99) // 100] AS fill_p99,
       to_settle[(50 * settled + 99) // 100] AS settle_p50, to_settle[(90 * settled + 99) // 100] AS settle_p90,
       to_settle[(99 * settled + 99) // 100] AS settle_p99
FROM routes
