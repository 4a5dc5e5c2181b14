SELECT DISTINCT request_id, chain_id, route, lower(trim(arg, ' ')) AS arg FROM lookups
