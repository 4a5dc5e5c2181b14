-- uses: distinct_requests, all_events
-- The answers to entity requests, without the events' parameters.
SELECT request_id,
       CASE WHEN e.table_name IS NOT NULL THEN 'found'
            WHEN r.chain_id IS NOT NULL AND regexp_full_match(arg, '[0-9]{12}-[0-9]{6}') THEN 'not_found'
            ELSE 'bad_request' END AS status,
       table_name, address, tx_hash, block_timestamp
FROM distinct_requests r
LEFT JOIN all_events e ON e.chain_id = r.chain_id AND format('{:012d}-{:06d}', block_number, log_index) = r.arg
WHERE route = 'entity'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY table_name, tx_hash) = 1
