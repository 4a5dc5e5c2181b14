-- uses: vaults
SELECT chain_id, owner, count(*) AS vault_count, sum(v.fill_count)::BIGINT AS fill_count,
       sum(liquid_balance) AS liquid_balance, sum(total_fees_earned) AS total_fees_earned,
       (SELECT count(DISTINCT e.signer)
        FROM vault_events e JOIN vault_created c ON c.chain_id = e.chain_id AND c.vault = e.address
        WHERE e.event_name = 'FastFilled' AND c.chain_id = v.chain_id AND c.owner = v.owner) AS signers
FROM vaults v
GROUP BY chain_id, owner
QUALIFY sum(v.fill_count) > avg(sum(v.fill_count)) OVER (PARTITION BY chain_id)
