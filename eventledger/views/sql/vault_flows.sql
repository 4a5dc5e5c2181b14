-- uses: numeric_vault_events, signed_deltas
SELECT made.chain_id, made.vault,
       ifnull(sum(m.liquid_change), 0) AS liquid_balance,
       ifnull(sum(m.exposure_change), 0) AS outstanding_exposure,
       ifnull(sum(e.to_protocol) FILTER (e.event_name = 'FeesAccrued'), 0) AS accrued_protocol_fees,
       ifnull(sum(e.to_protocol + e.to_lps) FILTER (e.event_name = 'FeesAccrued'), 0) AS total_fees_earned,
       ifnull(sum(e.assets) FILTER (e.event_name = 'Deposit'), 0) AS total_deposited,
       ifnull(sum(e.assets) FILTER (e.event_name = 'Withdraw'), 0) AS total_withdrawn,
       count(*) FILTER (e.event_name = 'FastFilled') AS fill_count,
       last(e.paused ORDER BY e.pos) FILTER (e.event_name = 'PausedSet' AND e.paused IS NOT NULL)
           IS NOT DISTINCT FROM 'true' AS paused,
       ifnull(max(e.block_number), min(made.block_number)) AS updated_at_block,
       ifnull(max(e.block_timestamp), min(made.block_timestamp)) AS updated_at_timestamp
FROM vault_created made
LEFT JOIN numeric_vault_events e ON e.chain_id = made.chain_id AND e.vault = made.vault
    AND e.event_name IN ('Deposit', 'Withdraw', 'FastFilled', 'ReimbursementRecorded', 'FeesAccrued', 'PausedSet')
LEFT JOIN signed_deltas m ON m.chain_id = e.chain_id AND m.block_number = e.block_number AND m.log_index = e.log_index
GROUP BY made.chain_id, made.vault
