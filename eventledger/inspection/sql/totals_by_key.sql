-- uses: numeric_vault_events
SELECT chain_id, vault,
       sum(to_protocol + to_lps) FILTER (event_name = 'FeesAccrued') AS total_fees_earned,
       sum(assets) FILTER (event_name = 'Deposit') AS total_deposited,
       sum(assets) FILTER (event_name = 'Withdraw') AS total_withdrawn,
       sum(to_protocol) FILTER (event_name = 'FeesAccrued') AS accrued_protocol_fees,
       sum(output_amount) FILTER (event_name = 'FastFilled') AS advanced,
       sum(amount_received) FILTER (event_name = 'ReimbursementRecorded') AS received,
       sum(exposure_cleared) FILTER (event_name = 'ReimbursementRecorded') AS cleared,
       nullif(count(*) FILTER (event_name = 'FastFilled'), 0) AS fill_count
FROM numeric_vault_events
WHERE event_name IN ('Deposit', 'Withdraw', 'FastFilled', 'ReimbursementRecorded', 'FeesAccrued', 'PausedSet')
GROUP BY ALL
