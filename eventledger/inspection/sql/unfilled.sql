SELECT intent_id, chain_id, destination_chain_id, deadline
FROM intent_created i
ANTI JOIN vault_events f
    ON f.event_name = 'FastFilled' AND f.intent_id = i.intent_id AND f.chain_id = i.destination_chain_id
