-- uses: fill_events, settlement_events
SELECT chain_id, intent_id, f.id AS fill, s.id AS settlement
FROM (FROM fill_events WHERE attempt = 1 AND intent_id IS NOT NULL) f
FULL JOIN (FROM settlement_events WHERE attempt = 1) s USING (chain_id, intent_id)
