-- uses: numeric_vault_events
WITH switches AS (
    SELECT chain_id, vault, pos, block_timestamp, paused = 'true' AS pauses
    FROM numeric_vault_events
    WHERE event_name = 'PausedSet' AND paused IS NOT NULL
    QUALIFY pauses <> lag(pauses, 1, false) OVER (PARTITION BY chain_id, vault ORDER BY pos)
), spells AS (
    SELECT *, lead(pos) OVER history AS end_pos, lead(block_timestamp) OVER history - block_timestamp AS seconds
    FROM switches
    WINDOW history AS (PARTITION BY chain_id, vault ORDER BY pos)
)
SELECT chain_id, vault, pos[1] AS start_block, pos[2] AS start_log_index, end_pos[1] AS end_block, seconds,
       (SELECT count(*) FROM numeric_vault_events f
        WHERE f.event_name = 'FastFilled' AND f.chain_id = s.chain_id AND f.vault = s.vault
          AND f.pos > s.pos AND (s.end_pos IS NULL OR f.pos < s.end_pos)) AS fills_while_paused
FROM spells s
WHERE pauses
