-- uses: numeric_vault_events
WITH advances AS (
    SELECT chain_id, vault, sum(if(event_name = 'FastFilled', output_amount, -exposure_cleared)) AS unpaid,
           min(block_timestamp) FILTER (event_name = 'FastFilled') AS since
    FROM numeric_vault_events
    WHERE event_name IN ('FastFilled', 'ReimbursementRecorded') AND intent_id IS NOT NULL
    GROUP BY chain_id, vault, intent_id
)
SELECT chain_id, vault,
       CASE WHEN tip_timestamp - since < 3600 THEN 'under_1h' WHEN tip_timestamp - since < 86400 THEN 'under_1d'
            WHEN tip_timestamp - since < 604800 THEN 'under_7d' ELSE 'older' END AS age_bucket,
       count(*) AS advances, sum(unpaid) AS open_amount, min(since) AS oldest_timestamp
FROM advances JOIN chain_heads USING (chain_id)
WHERE unpaid > 0
GROUP BY ALL
