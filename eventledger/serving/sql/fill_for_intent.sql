-- uses: distinct_requests, fills
SELECT request_id, f.id IS NOT NULL AS found, f.id, f.vault, f.fee_bps, f.delivered_via
FROM distinct_requests r
LEFT JOIN fill_events e ON e.chain_id = r.chain_id AND e.intent_id = r.arg AND e.attempt = 1
LEFT JOIN fills f ON f.chain_id = e.chain_id AND f.block_number = e.block_number AND f.id = e.id
WHERE route = 'fill'
