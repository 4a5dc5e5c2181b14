-- uses: priced_balances
WITH spans AS (
    SELECT *, greatest(0, lead(block_timestamp, 1, tip_timestamp) OVER history - block_timestamp) AS span
    FROM priced_balances LEFT JOIN chain_heads USING (chain_id)
    WINDOW history AS (PARTITION BY chain_id, vault ORDER BY block_number, log_index)
)
SELECT chain_id, vault,
       sum(if(tier = 1, span, 0))::BIGINT AS seconds_base, sum(if(tier = 2, span, 0))::BIGINT AS seconds_mid,
       sum(if(tier = 3, span, 0))::BIGINT AS seconds_high, sum(if(tier = 4, span, 0))::BIGINT AS seconds_critical,
       sum(utilisation_bps::HUGEINT * span) / nullif(sum(span), 0) AS mean_utilisation_bps
FROM spans
GROUP BY chain_id, vault
