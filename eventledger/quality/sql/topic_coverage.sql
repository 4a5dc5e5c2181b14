SELECT chain_id, topic0, count(DISTINCT (block_hash, log_index)) AS log_count,
       count(DISTINCT lower(address)) AS emitters,
       min(block_number) AS first_block, max(block_number) AS last_block,
       count(abi_name) > 0 AS declared, count(*) FILTER (e.listed) > 0 AS listed, min(event_name) AS event_name,
       list_sort(list_distinct(list(abi_name))) AS abi_names
FROM (SELECT *, ifnull(lower(topics[1]), 'none') AS topic0 FROM raw_logs) LEFT JOIN abi_events e USING (topic0)
GROUP BY chain_id, topic0
