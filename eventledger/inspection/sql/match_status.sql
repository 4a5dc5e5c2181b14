-- uses: cross_chain_intents
SELECT chain_id, fast_status, canonical_status, count(*) AS intent_count FROM cross_chain_intents GROUP BY ALL
