-- uses: numeric_vault_events
WITH positions AS (
    SELECT chain_id, vault, if(event_name = 'Deposit', receiver, share_owner) AS holder,
           ifnull(sum(assets) FILTER (event_name = 'Deposit'), 0) AS deposited,
           ifnull(sum(assets) FILTER (event_name = 'Withdraw'), 0) AS withdrawn,
           ifnull(sum(if(event_name = 'Deposit', shares, -shares)), 0) AS shares
    FROM numeric_vault_events
    WHERE event_name IN ('Deposit', 'Withdraw') AND holder IS NOT NULL
    GROUP BY ALL
)
SELECT *, if(shares > 0, shares::DOUBLE / sum(greatest(shares::DOUBLE, 0)) OVER (PARTITION BY chain_id, vault), 0)
              AS ownership
FROM positions
