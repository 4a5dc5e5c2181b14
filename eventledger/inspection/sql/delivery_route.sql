-- uses: fills
SELECT DISTINCT chain_id, intent_id, delivered_via, token_out, amount_out FROM fills WHERE intent_id IS NOT NULL
