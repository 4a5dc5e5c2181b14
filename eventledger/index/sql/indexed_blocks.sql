SELECT chain_id, as_of, if(as_of > tip, 0, tip - as_of) AS lag_blocks,
       if(finalized IS NULL, NULL, least(finalized, as_of)) AS sealed_through
FROM (SELECT chain_id, max(block_number) AS as_of FROM block_headers GROUP BY chain_id)
LEFT JOIN chain_heads USING (chain_id)
