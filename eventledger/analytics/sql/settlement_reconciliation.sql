-- uses: settlement_events, numeric_vault_events
SELECT chain_id, vault, intent_id, paid, recorded,
       CASE WHEN paid = recorded THEN 'matched' WHEN paid <> recorded THEN 'amount_differs'
            WHEN paid IS NULL THEN 'vault_only' ELSE 'receiver_only' END AS status,
       ifnull(paid, 0) - ifnull(recorded, 0) AS difference
FROM (SELECT chain_id, vault, intent_id, ifnull(sum(amount), 0) AS paid
      FROM settlement_events WHERE event_name = 'LpReimbursed' GROUP BY ALL)
FULL JOIN (SELECT chain_id, vault, intent_id, ifnull(sum(amount_received), 0) AS recorded
           FROM numeric_vault_events WHERE event_name = 'ReimbursementRecorded' GROUP BY ALL)
    USING (chain_id, vault, intent_id)
WHERE vault IS NOT NULL AND intent_id IS NOT NULL
