-- uses: all_events
WITH progress AS (
    SELECT chain_id, max(block_number) AS last_block
    FROM (SELECT chain_id, block_number FROM all_events UNION ALL SELECT chain_id, block_number FROM block_headers)
    GROUP BY chain_id
)
SELECT chain_id, chain_name, last_block, tip,
       if(last_block IS NULL, NULL, greatest(tip - last_block, 0)) AS lag_blocks,
       if(last_block IS NULL, NULL, least(finalized, last_block)) AS sealed_through,
       count(*) FILTER (block_number <= finalized) AS sealed_rows,
       count(*) FILTER (block_number > finalized) AS hot_rows
FROM chain_heads LEFT JOIN progress USING (chain_id) LEFT JOIN all_events USING (chain_id)
GROUP BY chain_id, chain_name, last_block, tip, finalized
