WITH events AS (
    SELECT *, 'intent_created' AS source_table FROM intent_created
    UNION ALL BY NAME SELECT *, 'vault_created' AS source_table FROM vault_created
    UNION ALL BY NAME SELECT *, 'vault_events' AS source_table FROM vault_events
    UNION ALL BY NAME SELECT *, 'receiver_events' AS source_table FROM receiver_events
    UNION ALL BY NAME SELECT *, 'control_events' AS source_table FROM control_events
    UNION ALL BY NAME SELECT *, 'token_transfers' AS source_table FROM token_transfers
), grouped AS (
    SELECT chain_id, source_table, count(*) AS row_count, count(delay) AS n, list(delay ORDER BY delay) AS delays,
           count(*) FILTER (delay > 3600) AS over_1h, count(*) FILTER (delay > 21600) AS over_6h
    FROM (SELECT *, (epoch_us(indexed_at) + 999999) // 1000000 - block_timestamp AS delay FROM events)
    GROUP BY ALL
)
SELECT chain_id, source_table, row_count, delays[(500 * n + 999) // 1000] AS delay_p50,
       delays[(900 * n + 999) // 1000] AS delay_p90, delays[(990 * n + 999) // 1000] AS delay_p99,
       delays[(999 * n + 999) // 1000] AS delay_p999, delays[n] AS delay_max, over_1h, over_6h
FROM grouped
