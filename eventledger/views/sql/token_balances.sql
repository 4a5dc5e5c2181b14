-- uses: holder_legs
SELECT chain_id, token, holder, ifnull(sum(change), 0) AS balance, count(DISTINCT pos) AS transfer_count,
       max(block_number) AS last_block
FROM holder_legs
GROUP BY ALL
