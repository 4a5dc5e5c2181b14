-- uses: numeric_vault_events
WITH changes AS (
    SELECT chain_id, vault, pos, if(event_name = 'Deposit', receiver, share_owner) AS holder,
           if(event_name = 'Deposit', shares, -shares) AS change
    FROM numeric_vault_events
    WHERE event_name IN ('Deposit', 'Withdraw') AND holder IS NOT NULL
), fees AS (
    SELECT chain_id, vault, pos, to_lps::DOUBLE AS fee
    FROM numeric_vault_events
    WHERE event_name = 'FeesAccrued' AND to_lps IS NOT NULL
), stakes AS (
    SELECT chain_id, vault, f.pos, holder, sum(change)::DOUBLE AS held
    FROM fees f JOIN changes c USING (chain_id, vault)
    WHERE c.pos < f.pos
    GROUP BY ALL
    HAVING sum(change) > 0
), parts AS (
    SELECT chain_id, vault, ifnull(holder, 'unallocated') AS holder,
           fee * ifnull(held / sum(held) OVER (PARTITION BY chain_id, vault, pos), 1) AS part
    FROM fees LEFT JOIN stakes USING (chain_id, vault, pos)
    UNION ALL
    SELECT chain_id, vault, holder, NULL FROM changes
)
SELECT chain_id, vault, holder, ifnull(sum(part), 0) AS fees_earned, count(part) AS fee_count
FROM parts
GROUP BY ALL
