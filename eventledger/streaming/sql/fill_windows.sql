-- uses: fill_events
SELECT chain_id, (block_timestamp // 900 - steps_back) * 900 AS window_start, count(*) AS fill_count,
       ifnull(sum(input_amount), 0) AS volume, ifnull(sum(fee_amount), 0) AS fees, max(fee_bps) AS top_fee_bps
FROM (SELECT *, unnest([0, 1, 2, 3]) AS steps_back FROM fill_events)
WHERE epoch_us(indexed_at) <= (block_timestamp + 3600) * 1000000
GROUP BY ALL
