SELECT chain_id, block_number, log_index, paused, paused IS NOT DISTINCT FROM 'true' AS is_paused
FROM vault_events
WHERE event_name = 'PausedSet'
