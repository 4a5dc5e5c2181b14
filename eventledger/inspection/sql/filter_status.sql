-- uses: intents
SELECT * FROM intents WHERE fill IS NOT NULL
