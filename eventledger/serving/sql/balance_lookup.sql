-- uses: distinct_requests, token_balances
SELECT request_id, token, holder, balance
FROM distinct_requests r JOIN token_balances b ON b.chain_id = r.chain_id AND b.holder = r.arg
WHERE route = 'balance'
