-- uses: pending_intents
SELECT * FROM pending_intents QUALIFY row_number() OVER (ORDER BY created_at_timestamp, id) <= 50
