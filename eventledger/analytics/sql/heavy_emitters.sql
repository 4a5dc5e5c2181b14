SELECT l.chain_id, lower(l.address) AS address, count(*) AS estimated_rows, count(b.address) > 0 AS is_bound
FROM raw_logs l LEFT JOIN contract_bindings b ON b.chain_id = l.chain_id AND b.address = lower(l.address)
GROUP BY l.chain_id, lower(l.address)
HAVING 100 * count(*) >= (SELECT count(*) FROM raw_logs)
