-- uses: token_balances
SELECT chain_id, token, row_number() OVER (PARTITION BY chain_id, token ORDER BY balance DESC, holder) AS holder_rank,
       holder, balance, balance::DOUBLE / sum(balance::DOUBLE) OVER (PARTITION BY chain_id, token) AS share
FROM token_balances
WHERE balance > 0
QUALIFY holder_rank <= 10
