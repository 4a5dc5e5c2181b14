-- uses: fill_events
WITH weekly AS (
    SELECT chain_id, date_trunc('week', make_timestamp(block_timestamp * 1000000))::DATE AS week, vault,
           count(*) AS fill_count, ifnull(sum(input_amount), 0) AS volume, ifnull(sum(fee_amount), 0) AS fees
    FROM fill_events
    GROUP BY ALL
)
SELECT *, volume::DOUBLE / nullif(sum(volume::DOUBLE) OVER (PARTITION BY chain_id, week), 0) AS share,
       rank() OVER (PARTITION BY chain_id, week ORDER BY volume DESC) AS volume_rank
FROM weekly
