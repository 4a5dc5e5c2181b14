-- What each owner's vaults on a chain hold and have filled, and how many signers filled for them.
WITH totals AS (
    SELECT chain_id, owner, count(*) AS vault_count, sum(fill_count) AS fill_count,
           sum(liquid_balance) AS liquid_balance, sum(total_fees_earned) AS total_fees_earned
    FROM vaults
    GROUP BY chain_id, owner
), signers AS (
    SELECT chain_id, owner, count(DISTINCT signer) AS signers
    FROM (SELECT DISTINCT chain_id, address AS id, signer FROM liquidity_vault__fast_filled)
    JOIN vaults USING (chain_id, id)
    GROUP BY chain_id, owner
)
SELECT chain_id, owner, vault_count, fill_count, liquid_balance, total_fees_earned, coalesce(signers, 0) AS signers
FROM totals LEFT JOIN signers USING (chain_id, owner)
