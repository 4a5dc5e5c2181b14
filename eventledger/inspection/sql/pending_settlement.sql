-- uses: protocol_events
SELECT chain_id, ifnull(sum(owed) FILTER (kind = 'FastFilled'), 0) AS advanced,
       ifnull(sum(-owed) FILTER (kind <> 'FastFilled'), 0) AS cleared, ifnull(sum(owed), 0) AS pending_settlement_value,
       if(sum(owed) > 0, min(block_timestamp) FILTER (kind = 'FastFilled'), 0) AS oldest_unsettled_timestamp
FROM protocol_events
GROUP BY chain_id
